"""cohortkit: member profiling and audience analytics on Apache Spark.

Subpackages:

* ``sources``: reading warehouse tables and databases, writing partitioned tables and appends;
* ``functions``: column transforms and the byte layouts of encoded member sets;
* ``operators``: exact member sets as rows, label indexes, ranking, joins and bounded summaries;
* ``plans``: the jobs (label index, tags, settlement, recommendations, audiences, dictionary, reports);
* ``streaming``: jobs kept current with Structured Streaming.
"""
