"""Raw dump text -> flattened series records, with a quarantine for lines that fail.

A dump file holds a few banner log lines, then one JSON object per line:
``{"metric": {"__name__": ..., "<label>": ...}, "values": [...], "timestamps": [...]}``.
Lines are parsed with one fixed schema (never inferred per file) and must be exactly one JSON
object: text after it, a second object or single quotes reject the line.  Labels are strings, a
value is a JSON number or one of the strings 'NaN', '+Inf', 'Inf', '-Inf' or decimal text, and
timestamps are integers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kubecast.schema import LABEL_COLUMNS, LABEL_KEYS

# Values are read as text so that quoted specials do not null the whole array.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("timestamps", T.ArrayType(T.LongType())),
        T.StructField("values", T.ArrayType(T.StringType())),
    ]
)
WRAPPED_SCHEMA = T.StructType([T.StructField("line", LINE_SCHEMA)])
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Accepted value text: the special names and plain decimal numbers.
VALUE_TEXT = r"^(NaN|[+-]?Inf|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)$"

PARSED_COLUMNS = ["path", "file_name", "line_no", *LABEL_COLUMNS, "timestamps", "values"]


def is_candidate(line: Column) -> Column:
    """A record line: its first non-blank character is '{'."""
    return line.rlike(r"^\s*\{")


def _parse(lines: DataFrame) -> DataFrame:
    """Candidate lines with their arrays and labels (name -> JSON value).

    Labels are NULL unless the line is exactly one object with a metric object.  The line is read
    twice, as the first of two array elements and as the only field of an object.  Text after the
    object may close the array or add a field, but never passes for both.
    """
    cand = lines.filter(is_candidate(F.col("line")))
    element = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit(",0]")), "array<variant>", STRICT_JSON)
    field = F.from_json(F.concat(F.lit('{"line":'), F.col("line"), F.lit("}")), WRAPPED_SCHEMA, STRICT_JSON)
    metric = F.try_variant_get(F.get("__element", F.lit(0)), "$.metric", "map<string,variant>")
    parsed = cand.withColumn("__element", element).withColumn("__j", field["line"])
    one = (F.size("__element") == 2) & F.col("__j").isNotNull()
    return parsed.withColumn("__labels", F.when(one, metric)).drop("__element")


def _labels_ok() -> Column:
    return F.forall(F.map_values("__labels"), lambda v: F.schema_of_variant(v) == "STRING")


def _times_ok(times: Column) -> Column:
    return F.forall(times, lambda t: t.isNotNull())


def _value_ok(values: Column) -> Column:
    return F.forall(values, lambda v: v.isNotNull() & v.rlike(VALUE_TEXT))


def _flatten(parsed: DataFrame, keep) -> DataFrame:
    labels = [F.try_variant_get(F.col("__labels").getItem(k), "$", "string").alias(c) for k, c in zip(LABEL_KEYS, LABEL_COLUMNS)]
    values = F.transform("__j.values", lambda v: v.try_cast("double"))
    return parsed.select(*keep, *labels, F.col("__j.timestamps").alias("timestamps"), values.alias("values"))


def _reason() -> Column:
    """Why a candidate line is rejected, or NULL when it is kept.

    'unparsable': not one JSON object with a metric object; 'bad_labels': a label that is no
    string; 'bad_arrays': timestamps or values missing or of the wrong types; 'bad_values': a
    value string that is no number; 'ragged': arrays of unequal length.
    """
    times, values = F.col("__j.timestamps"), F.col("__j.values")
    return (
        F.when(F.col("__labels").isNull(), F.lit("unparsable"))
        .when(~_labels_ok(), F.lit("bad_labels"))
        .when(times.isNull() | values.isNull() | ~_times_ok(times), F.lit("bad_arrays"))
        .when(~_value_ok(values), F.lit("bad_values"))
        .when(F.size(times) != F.size(values), F.lit("ragged"))
    )


def parse_dump_lines(lines: DataFrame):
    """Split raw dump lines into (records, rejects).

    records: path, file_name, line_no, the twelve labels (NULL when absent), timestamps and
    values in line order, for parsed lines with equal array lengths.
    rejects: path, file_name, line_no, reason and the line, for candidate lines that failed.
    Banner and blank lines are skipped silently.
    """
    parsed = _parse(lines).withColumn("__reason", _reason())
    good = _flatten(parsed.filter(F.col("__reason").isNull()), ["path", "file_name", "line_no"])
    bad = parsed.filter(F.col("__reason").isNotNull()).select(
        "path", "file_name", "line_no", F.col("__reason").alias("reason"), "line"
    )
    return good, bad


def parse_dump_records(lines: DataFrame) -> DataFrame:
    """Parsed records keyed by file name, unequal lengths kept: the form of decoded records."""
    parsed = _parse(lines).withColumn("__reason", _reason())
    return _flatten(parsed.filter(F.col("__reason").isNull() | (F.col("__reason") == "ragged")), ["file_name"])


def label_names(lines: DataFrame) -> DataFrame:
    """Distinct label names of lines that are JSON objects with a metric object.

    Returns label, column (the flattened column name) and lines, the number of lines holding
    the label.  The arrays of a line play no part here.
    """
    keys = _parse(lines).select(F.explode(F.map_keys("__labels")).alias("label"))
    return keys.groupBy("label").agg(F.count(F.lit(1)).alias("lines")).select(
        "label", F.concat(F.lit("metric_"), F.col("label")).alias("column"), "lines"
    )
