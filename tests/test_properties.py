"""Properties: results do not depend on partitioning; erasure leaves no trace."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobsift.plans import jobs as J
from jobsift.plans.store import Snapshots
from jobsift.operators import maintenance
from jobsift.sources.tables import read_table


def test_search_results_do_not_depend_on_partitions(spark, data_root):
    folder = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outs = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            outs.append(sorted(tuple(r) for r in J.search_results_job(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert outs[0] == outs[1]


def test_erasure_leaves_no_row_of_the_user(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    users = read_table(spark, folder, "users")
    ids = users.filter(F.col("user_id") % 3 == 0).select("user_id")
    emails = users.filter(F.col("user_id") % 3 == 1).select("email").limit(5)
    parts = maintenance.erase_users(users, read_table(spark, folder, "notifications"),
                                    read_table(spark, folder, "searches"), read_table(spark, folder, "matches"),
                                    read_table(spark, folder, "signups"), ids, emails)
    snaps = Snapshots(spark, str(tmp_path))
    left = {name: snaps.write(df, name) for name, (df, _) in parts.items()}
    gone = ids.unionByName(users.join(emails, "email", "left_semi").select("user_id")).distinct()
    for name in ("users", "notifications", "searches", "signups"):
        assert left[name].join(gone, "user_id", "left_semi").count() == 0, name
    gone_searches = read_table(spark, folder, "searches").join(gone, "user_id", "left_semi").select("search_id")
    assert left["matches"].join(gone_searches, "search_id", "left_semi").count() == 0
    kept = read_table(spark, folder, "users").join(gone, "user_id", "left_anti").count()
    assert left["users"].count() == kept
