"""Parsing raw dump text: banners skipped, odd values accepted, bad lines quarantined."""

import json

from kubecast.schema import DUMP_LINES
from kubecast.sources import dumps

# Made-up dump lines for the test, shaped like a decoder's output.
BANNER = 'level=info msg="dumping series" format=jsonl'


def line(labels, values, timestamps):
    return json.dumps({"metric": labels, "values": values, "timestamps": timestamps})


def frame(spark, lines):
    rows = [("dumps/a/f.json", "f.json", i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, DUMP_LINES)


def test_parse_and_quarantine(spark):
    lines = [
        BANNER,
        line({"pod": "p", "__name__": "m", "namespace": "n"}, [1, "NaN", "+Inf", "1.5", "-Inf", "Inf"], [1, 2, 3, 4, 5, 6]),
        line({"__name__": "m"}, [1.0, 2.0], [1]),
        line({"__name__": "m"}, [1.0, "abc"], [1, 2]),
        line({"__name__": "m"}, [1.0], [1.5]),
        '{"metric":{"__name__":"m"},"values":[1.0',
        "",
        "   " + line({"__name__": "m", "container": "c"}, [], []),
    ]
    good, bad = dumps.parse_dump_lines(frame(spark, lines))
    rows = {r["line_no"]: r for r in good.collect()}
    assert set(rows) == {2, 8}
    vals = rows[2]["values"]
    assert vals[0] == 1.0 and vals[1] != vals[1] and vals[2] == float("inf") and vals[3] == 1.5
    assert vals[4] == float("-inf") and vals[5] == float("inf")
    assert rows[2]["metric_pod"] == "p" and rows[2]["metric_container"] is None
    assert rows[8]["metric_container"] == "c" and rows[8]["timestamps"] == []
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {3: "ragged", 4: "bad_values", 5: "bad_arrays", 6: "unparsable"}


def test_label_order_is_irrelevant(spark):
    a = line({"__name__": "m", "pod": "p", "namespace": "n"}, [1], [1])
    b = line({"namespace": "n", "pod": "p", "__name__": "m"}, [1], [1])
    good, _ = dumps.parse_dump_lines(frame(spark, [a, b]))
    got = [tuple(r)[3:] for r in good.collect()]
    assert got[0] == got[1]


def test_label_discovery_counts_lines(spark):
    lines = [BANNER, line({"__name__": "m", "pod": "p"}, [1], [1]), line({"__name__": "m", "Pod": "q"}, [1], [1]),
             '{"metric":{"__name__":"m"',
             # A complete object whose arrays are malformed still names its labels.
             line({"__name__": "m", "node": "n"}, [1], [1.5])]
    got = {r["label"]: (r["column"], r["lines"]) for r in dumps.label_names(frame(spark, lines)).collect()}
    assert got == {"__name__": ("metric___name__", 3), "pod": ("metric_pod", 1), "Pod": ("metric_Pod", 1),
                   "node": ("metric_node", 1)}


def test_parsed_records_keep_ragged_for_union(spark):
    recs = dumps.parse_dump_records(frame(spark, [line({"__name__": "m"}, [1.0, 2.0], [1])]))
    assert recs.count() == 1 and recs.columns[0] == "file_name"


# Lines made up for the test: each breaks one rule of the format.
REJECTED = {
    '{"metric":{"__name__":"a"},"values":[1],"timestamps":[1]} trailing': "unparsable",
    '{"metric":{"__name__":"a"},"values":[1],"timestamps":[1]}]': "unparsable",
    '{"metric":{"__name__":"a"},"values":[1],"timestamps":[1]}}': "unparsable",
    '{"metric":{"__name__":"a"},"values":[1],"timestamps":[1]}{"metric":{"__name__":"b"},"values":[1],"timestamps":[1]}': "unparsable",
    '{"metric":{"__name__":"a"},"values":[1],"timestamps":[1]},{"metric":{"__name__":"b"},"values":[1],"timestamps":[1]}': "unparsable",
    '{"metric":{"__name__":"a"},"values":[1],"timestamps":[1]},0]': "unparsable",
    '{"metric":{"__name__":"a"},"values":[1],"timestamps":[1]},0],[': "unparsable",
    '{"metric":{"__name__":"a"},"values":[1],"timestamps":[1]},"b":1': "unparsable",
    "{'metric':{'__name__':'a'},'values':[1],'timestamps':[1]}": "unparsable",
    '{"metric":7,"values":[1],"timestamps":[1]}': "unparsable",
    '{"metric":{"__name__":"a","pod":5},"values":[1],"timestamps":[1]}': "bad_labels",
    '{"metric":{"__name__":"a","pod":{"x":"y"}},"values":[1],"timestamps":[1]}': "bad_labels",
    '{"metric":{"__name__":"a"},"values":[1],"timestamps":[null]}': "bad_arrays",
    '{"metric":{"__name__":"a"},"values":[1],"timestamps":[1.5]}': "bad_arrays",
    '{"metric":{"__name__":"a"},"values":[true],"timestamps":[1]}': "bad_values",
    '{"metric":{"__name__":"a"},"values":[1,2],"timestamps":[1]}': "ragged",
}


def test_lines_that_are_not_one_strict_record_are_quarantined(spark):
    tabbed = '\t {"metric":{"__name__":"a"},"values":[1],"timestamps":[1]}  '
    good, bad = dumps.parse_dump_lines(frame(spark, [*REJECTED, tabbed]))
    assert {r["line"]: r["reason"] for r in bad.collect()} == REJECTED
    assert [r["metric___name__"] for r in good.collect()] == ["a"]
    assert {r["lines"] for r in dumps.label_names(frame(spark, [k for k, why in REJECTED.items() if why == "unparsable"])).collect()} == set()
