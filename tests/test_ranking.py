"""Global positions and ranks on tables that fill many ranges."""

from pyspark.sql import functions as F

from huddle.operators.ranking import global_rank, global_row_number


def test_row_numbers_with_extra_columns(spark):
    rows = spark.range(50_000).select(F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    found = [r["k"] for r in global_row_number(rows, [F.col("k")]).orderBy("position").select("k").collect()]
    assert found == sorted(found)


def test_ranks_of_many_distinct_values(spark):
    rows = spark.range(5_000).select("id", (F.col("id") * F.col("id") % 4_999).alias("size"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    found = global_rank(rows, "size").collect()
    sizes = sorted((r["size"] for r in found), reverse=True)
    first = {}
    for place, size in enumerate(sizes, 1):
        first.setdefault(size, place)
    assert len(found) == 5_000 and all(r["rank"] == first[r["size"]] for r in found)
