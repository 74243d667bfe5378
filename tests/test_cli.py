import logging
import os

import pytest

from shapemeter import cli


def test_cli_reports_total_of_json_lines(spark, scratch, caplog):
    # Lines made up for the test: two good shapes, a circle without radius, a bad line and a negative side.
    text = "\n".join([
        '{"height": 1.5, "width": 12, "type": "Rectangle"}',
        '{"type": "circle", "side": 4}',
        '{"base": "7", "type": "triangle", "height": 8}',
        "not json at all",
        "",
        '{"type": "rectangle", "width": 3, "height": -1}',
    ])
    path = os.path.join(scratch, "shapes.jsonl")
    with open(path, "w") as fh:
        fh.write(text + "\n")
    with caplog.at_level(logging.INFO, logger="shapemeter"):
        report = cli.main([path])
    assert report == "Total area: 43.00"
    assert "Total area: 43.00" in caplog.text


def test_cli_choices(spark, scratch):
    # Lines made up for the test.
    good, bad = os.path.join(scratch, "good.jsonl"), os.path.join(scratch, "bad.jsonl")
    with open(good, "w") as fh:
        fh.write('{"type": "rectangle", "width": 2, "height": 5}\n'
                 '{"type": "rectangle", "width": -1, "height": 4}\n')
    with open(bad, "w") as fh:
        fh.write('\n{"type": "circle", "radius": 1}\n{"type": "Prism", "depth": 3}\n')
    kinds = os.path.join(scratch, "kinds")
    spark.createDataFrame([("prism", ["depth"], "depth ^ 2", None)],
                          "kind string, fields array<string>, area_expr string, perimeter_expr string"
                          ).write.parquet(kinds)
    assert cli.main([good, "--fail-fast"]) == "Total area: 6.00"
    assert cli.main([good, "--strict"]) == "Total area: 10.00"
    assert cli.main([good, bad, "--kinds", kinds]) == "Total area: 9.00"
    with pytest.raises(Exception, match=r"bad\.jsonl, line_no=3: status unknown_type"):
        cli.main([good, bad, "--fail-fast"])
