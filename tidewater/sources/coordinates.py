"""Point files: raw lines in, numbered 2-D points out, bad lines quarantined.

A point file is held as lines ``file_name, line_no, line`` (1-based line
numbers). ``read_line_files`` builds that shape from text files; the parsers
work on it whatever its origin, so a table of landed lines and a folder of
files go through the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import parse_decimal
from tidewater.operators.indexing import dense_index


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``file_name, line_no, line``, one row per physical line.

    Each file is read whole (point files are tens of thousands of lines), so
    line numbers are exact; files are spread over tasks.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )
    body = F.regexp_replace("value", r"\n\z", "")
    lines = raw.select(
        "file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")
    )
    return lines.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("line", r"\r\z", "").alias("line"),
    )


def _number_points(accepted: DataFrame) -> DataFrame:
    numbered = dense_index(accepted, ["file_name"], ["line_no"], id_col="id")
    return numbered.select("file_name", "line_no", "id", "x", "y")


def split_coordinate_csv(lines: DataFrame, x_idx: int = 2, y_idx: int = 3) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected lines of comma-separated point files.

    Lines of files ending ``.csv`` containing ``longitude`` anywhere are dropped
    (headers, also repeated ones). The rest are split at every comma, quotes
    meaning nothing; x and y are the fields at ``x_idx`` and ``y_idx``. A line
    whose fields are missing, empty or not finite numbers is rejected.
    """
    csv = lines.filter(F.col("file_name").endswith(".csv")).filter(
        ~F.coalesce(F.col("line").contains("longitude"), F.lit(False))
    )
    fields = F.split(F.col("line"), ",", -1)
    parsed = csv.select(
        "file_name",
        "line_no",
        "line",
        parse_decimal(F.get(fields, x_idx)).alias("x"),
        parse_decimal(F.get(fields, y_idx)).alias("y"),
    )
    ok = F.col("x").isNotNull() & F.col("y").isNotNull()
    accepted = parsed.filter(ok).select("file_name", "line_no", "x", "y")
    rejected = parsed.filter(~ok).select(
        "file_name", "line_no", "line", F.lit("unparseable").alias("reason")
    )
    return accepted, rejected


def parse_coordinate_csv(lines: DataFrame, x_idx: int = 2, y_idx: int = 3) -> DataFrame:
    """Numbered points of comma-separated files: ``file_name, line_no, id, x, y``.

    ``id`` is the 0-based rank of the line among the accepted lines of its file.
    """
    accepted, _ = split_coordinate_csv(lines, x_idx, y_idx)
    return _number_points(accepted)


def split_delimited_points(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected lines of headerless point files.

    ``.txt`` files split at every single space; x and y are the first two fields
    and the rest is ignored (two spaces make an empty field, which fails).
    ``.tsv`` files split at every tab; every field is a coordinate and the files
    are 2-D, so any other field count fails.
    """
    name = F.col("file_name")
    txt_fields = F.split(F.col("line"), " ", -1)
    tsv_fields = F.split(F.col("line"), "\t", -1)
    is_txt = name.endswith(".txt")
    fields = F.when(is_txt, txt_fields).otherwise(tsv_fields)
    width_ok = F.when(is_txt, F.size(txt_fields) >= 2).otherwise(F.size(tsv_fields) == 2)
    picked = lines.filter(is_txt | name.endswith(".tsv")).select(
        "file_name", "line_no", "line", fields.alias("_f"), width_ok.alias("_w")
    )
    parsed = picked.select(
        "file_name",
        "line_no",
        "line",
        F.when(F.col("_w"), parse_decimal(F.get("_f", 0))).alias("x"),
        F.when(F.col("_w"), parse_decimal(F.get("_f", 1))).alias("y"),
    )
    ok = F.col("x").isNotNull() & F.col("y").isNotNull()
    accepted = parsed.filter(ok).select("file_name", "line_no", "x", "y")
    rejected = parsed.filter(~ok).select(
        "file_name", "line_no", "line", F.lit("unparseable").alias("reason")
    )
    return accepted, rejected


def parse_delimited_points(lines: DataFrame) -> DataFrame:
    """Numbered points of space- and tab-separated files: ``file_name, line_no, id, x, y``."""
    accepted, _ = split_delimited_points(lines)
    return _number_points(accepted)


def all_points(lines: DataFrame) -> DataFrame:
    """Points of every supported file kind, numbered per file."""
    csv, _ = split_coordinate_csv(lines)
    other, _ = split_delimited_points(lines)
    return _number_points(csv.unionByName(other))
