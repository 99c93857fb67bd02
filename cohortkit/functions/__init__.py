"""Column transforms and the byte layouts of encoded member sets."""
