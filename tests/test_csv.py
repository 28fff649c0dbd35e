"""Reading CSV files."""

from __future__ import annotations

from finsentry.sources.tables import read_csv


def test_large_files_are_split_unless_values_span_lines(spark, tmp_path):
    plain, broken = tmp_path / "plain.csv", tmp_path / "broken.csv"
    plain.write_text("id,note\n" + "".join(f"{k},some text\n" for k in range(300_000)))
    broken.write_text('id,note\n1,"two\nlines"\n')
    table = read_csv(spark, str(plain))
    assert table.count() == 300_000 and table.rdd.getNumPartitions() > 1
    assert [tuple(r) for r in read_csv(spark, str(broken), multi_line=True).collect()] == [("1", "two\nlines")]
