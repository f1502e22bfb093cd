"""Report files and state lines: order, number text, and titles a line can't carry."""

import pytest
from pyspark.sql import functions as F
from linkrank.functions.lines import rank_text, state_line


def test_ranks_are_written_with_the_fewest_digits(spark):
    ranks = [2.0**-44, 1 / 3, 1.0, 0.25, 0.0, 1e-5, 9.5e-4, 0.1 + 0.2, 1234.5, 2.0**-20, 1.5e300, *(1 / n for n in range(3, 4000, 7))]
    frame = spark.createDataFrame([(r,) for r in ranks], "rank double").select("rank", rank_text("rank").alias("text"))
    for rank, written in frame.collect():
        assert float(written) == rank
        digits = written.split("E")[0].replace(".", "").strip("0")
        assert len(digits) == len(repr(rank).split("e")[0].replace(".", "").strip("0")), written
    assert frame.where(F.col("rank") == F.lit(2.0**-44)).first().text == "5.684341886080802E-14"
    odd = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),)], "rank double")
    assert [r[0] for r in odd.select(rank_text("rank")).collect()] == [None, "NaN", "Infinity"]


@pytest.mark.parametrize("title,links", [("a\tb", []), ("a", ["b\nc"]), ("a", ["b", ""])])
def test_a_title_that_a_state_line_cannot_hold_fails(spark, title, links):
    state = spark.createDataFrame([(title, 0.5, links)], "title string, rank double, links array<string>")
    with pytest.raises(Exception, match="can't hold"):
        state.select(state_line("title", "rank", "links")).collect()
