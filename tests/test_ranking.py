import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sitepulse.operators.ranking import competition_rank


def test_matches_window_rank_with_ties_and_nulls(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, rnd.randint(0, 40), float(rnd.randint(0, 5))])) for i in range(3000)]
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in rows], "id long, v double")
    df = df.repartition(7)
    for desc in (False, True):
        order = F.col("v").desc_nulls_last() if desc else F.col("v").asc_nulls_last()
        expect = {r.id: r.r for r in df.select("id", F.rank().over(Window.orderBy(order)).alias("r")).collect()}
        got = {r.id: r.r for r in competition_rank(df, "v", desc, "r").collect()}
        assert got == expect


def test_several_ranks_in_one_pass(spark):
    from sitepulse.operators.ranking import competition_ranks

    rnd = random.Random(5)
    rows = [(i, float(rnd.randint(0, 30)), rnd.choice([None, rnd.randint(0, 9)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, a double, b long").repartition(5)
    got = {r.id: (r.ra, r.rb) for r in competition_ranks(df, [("a", False, "ra"), ("b", True, "rb")]).collect()}
    wa = F.rank().over(Window.orderBy(F.col("a").asc_nulls_last()))
    wb = F.rank().over(Window.orderBy(F.col("b").desc_nulls_last()))
    expect = {r.id: (r.ra, r.rb) for r in df.select("id", wa.alias("ra"), wb.alias("rb")).collect()}
    assert got == expect
