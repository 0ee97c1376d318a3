import numpy as np
from pyspark.sql import functions as F

from sitepulse.operators import embedding


def spark_sql_buckets(df):
    """Brute-force bucket counts written with Spark SQL functions only."""
    tokens = F.regexp_extract_all(F.lower(F.col("text")), F.lit(r"[\p{L}\p{N}]+"), 0)
    return (
        df.select("id", F.explode(tokens).alias("t"))
        .select("id", F.pmod(F.conv(F.substring(F.md5("t"), 1, 8), 16, 10).cast("long"), F.lit(384)).alias("b"))
        .groupBy("id", "b").count()
    )


def test_lexical_matches_sql_counts(spark):
    # Made-up texts: mixed case, accents, CJK, digits, punctuation, empty and NULL.
    texts = ["Why did Straße-Ullo fail at 0:00?", "café CAFÉ café", "日本語のテキスト 123", "", None,
             "a a a b", "Grain website_name + check_date."]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: np.array(r.vector, dtype=np.float64)
           for r in embedding.lexical_embed(df, "id", "text").collect()}
    counts = {}
    for r in spark_sql_buckets(df).collect():
        counts.setdefault(r.id, np.zeros(384))[r.b] = r["count"]
    for i, t in enumerate(texts):
        v = counts.get(i, np.zeros(384))
        n = np.linalg.norm(v)
        expect = v / n if n > 0 else v
        assert np.allclose(got[i], expect, atol=1e-6), t
        assert len(got[i]) == 384


def test_word_order_and_case_do_not_matter(spark):
    df = spark.createDataFrame([(1, "Alpha beta GAMMA"), (2, "gamma ALPHA Beta")], "id long, text string")
    v = [r.vector for r in embedding.lexical_embed(df, "id", "text").orderBy("id").collect()]
    assert v[0] == v[1]


def test_provider_path_matches_default(spark):
    df = spark.createDataFrame([(1, "status page down"), (2, "latency 95th percentile")], "id long, text string")
    a = {r.id: r.vector for r in embedding.lexical_embed(df, "id", "text").collect()}
    b = {r.id: r.vector for r in embedding.embed_with_provider(df, "text", embedding.LexicalProvider).collect()}
    assert a == b
