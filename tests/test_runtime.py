"""Size-checked broadcasts and the shared work folder."""

from pricemill.runtime import broadcast_if_small, new_work_dir, work_root


def _broadcasts(df):
    return "ResolvedHint (strategy=broadcast)" in df._jdf.queryExecution().analyzed().toString()


def test_broadcast_only_under_the_bound(spark):
    small = spark.range(10)
    assert _broadcasts(broadcast_if_small(small, max_rows=10))
    assert not _broadcasts(broadcast_if_small(small, max_rows=9))


def test_work_dirs_are_fresh_and_below_the_checkpoint_folder(spark):
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(work_root(spark)) and b.startswith(work_root(spark))
