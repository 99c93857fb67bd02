"""Moving member sets in and out of serving stores as encoded bytes.

``export_bitmap_table`` turns a set table into one loadable row per set, in the
serving layout and in the portable Roaring layout, both as Base64 text.
``import_base64_sets`` reads such text back into member rows, and
``transcode_bitmap_table`` rewrites portable Roaring text as serving-layout
text row by row, without a shuffle and without member rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortkit.functions.setcodec import base64_text, decode_to_sets, encode_sets, transcode_to_serving
from cohortkit.operators.sets import bitmap_explode, bitmap_merge


def export_bitmap_table(sets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per non-empty set: ``keys``, ``members``, ``serving_base64`` and ``roaring_base64``.

    Fails when a member lies outside ``[0, 2^32)``.
    """
    enc = encode_sets(sets, keys)
    return enc.select(*keys, "members", base64_text("serving").alias("serving_base64"), base64_text("roaring").alias("roaring_base64"))


def import_base64_sets(df: DataFrame, keys: Sequence[str], column: str, id_col: str = "id_code") -> DataFrame:
    """One row per (keys, member) of the Base64 serving-layout sets in ``column``; rows sharing keys are merged.

    Text or bytes that do not decode fail the job; they never yield an empty set.
    """
    sets = decode_to_sets(df, list(keys), column, layout="serving", is_base64=True)
    return bitmap_explode(bitmap_merge(sets, list(keys)), id_col)


def transcode_bitmap_table(df: DataFrame, column: str, out: str = "serving_base64") -> DataFrame:
    """Replaces Base64 portable Roaring text in ``column`` by Base64 serving-layout text in ``out``; NULL stays NULL."""
    return transcode_to_serving(df, column, out)


def import_bitmap_table(df: DataFrame, keys: Sequence[str], column: str, layout: str = "serving", is_base64: bool = False) -> DataFrame:
    """Set table ``(keys, word, bits)`` of the encoded sets in ``column`` (raw bytes or Base64 text).

    ``layout`` is ``serving`` or ``roaring``; rows sharing keys are merged.
    """
    return bitmap_merge(decode_to_sets(df, list(keys), column, layout=layout, is_base64=is_base64), list(keys))
