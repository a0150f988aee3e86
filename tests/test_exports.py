"""Exports whose cells hold line breaks, and exports written from the collector log."""

import random

import pytest
from fencepost.sources import quoted_records
from fencepost.sources.tables import  read_table
from fencepost.sources.wide_csv import load_readings, parse_values, read_export_lines
from tests.test_sites import table


def records_of(text: str) -> list[str]:
    """Records by reading character by character; a cell open at the end goes."""
    records, cells, cell, quoted = [], [], "", False
    for c in text:
        if c == "\n" and not quoted:
            records.append(",".join([*cells, cell]))
            cells, cell = [], ""
        elif c == "," and not quoted:
            cells.append(cell)
            cell = ""
        else:
            quoted ^= c == '"'
            cell += c
    return records + [",".join(cells)] if quoted else records


@pytest.mark.parametrize("block_bits", [1, 12])
def test_records_equal_a_reading_by_characters(spark, monkeypatch, block_bits):
    monkeypatch.setattr(quoted_records, "BLOCK_BITS", block_bits)
    draw = random.Random(5)
    texts = {f"{i}.csv": "".join(draw.choice('ab,,"\n\n') for _ in range(draw.randrange(60))) + "\n" for i in range(200)}
    lines = [(name, i, line) for name, text in texts.items() for i, line in enumerate(text[:-1].split("\n"))]
    out = quoted_records.join_quoted_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    found = {name: [] for name in texts}
    for r in out.orderBy("file_name", "line_no").collect():
        assert r.line_no == len(found[r.file_name])
        found[r.file_name].append(r.line)
    assert found == {name: records_of(text) for name, text in texts.items()}


def test_lines_that_close_their_quotes_are_records(spark, sf0001):
    lines = read_table(spark, sf0001, "csv_lines").select("file_name", "line_no", "line")
    odd = lines.where("length(replace(line, '\"', '')) % 2 <> length(line) % 2").select("file_name").distinct()
    lines = lines.join(odd, "file_name", "left_anti").cache()
    assert lines.count() > 0
    joined = quoted_records.join_quoted_lines(lines)
    assert joined.exceptAll(lines).count() == 0 and lines.exceptAll(joined).count() == 0
