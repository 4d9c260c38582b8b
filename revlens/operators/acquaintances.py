"""People that users may know through their friends, and how far users are from popular ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.friend_lists import common_friends, numbered_friendships, through_friends
from revlens.operators.graph import top_in_degree
from revlens.sources.workspace import workspace_root


def friend_suggestions(edges: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, suggested_user_id, n_common, rank): whom most of a user's friends list, up to ``k`` each.

    Nobody is suggested whom the user lists already. Friends' lists are counted in groups of users
    and members, so no table has a row for each way from a user to a friend's friend.
    """
    workspace_root(edges.sparkSession)
    users, links = numbered_friendships(edges.where(F.col("src_user_id") != F.col("dst_user_id")))
    common = through_friends(links, common_friends(k), "u long, w long, n long")
    order = Window.partitionBy("u").orderBy(F.desc("n"), "w")
    # Written first: few rows per user are left, and counting them anew would cost the most.
    best = common.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k).checkpoint()
    return best.join(users.toDF("user_id", "u"), "u").join(users.toDF("suggested_user_id", "w"), "w").select(
        "user_id", "suggested_user_id", F.col("n").alias("n_common"), "rank"
    )


FRIEND_SUGGESTIONS_SQL = """
WITH d AS (SELECT DISTINCT src_user_id AS u, dst_user_id AS v FROM friendships WHERE src_user_id <> dst_user_id),
c AS (SELECT a.u, b.v AS w, count(*) AS n FROM d a JOIN d b ON b.u = a.v WHERE b.v <> a.u GROUP BY 1, 2),
r AS (SELECT c.*, row_number() OVER (PARTITION BY c.u ORDER BY n DESC, w) AS rank FROM c ANTI JOIN d ON d.u = c.u AND d.v = c.w)
SELECT u AS user_id, w AS suggested_user_id, n AS n_common, rank FROM r WHERE rank <= 10
"""


def steps_to_popular_users(edges: DataFrame) -> DataFrame:
    """(node, n_steps): the fewest friendship steps from each user to one of the ten most listed users.

    Steps follow the direction of the edges; users without a way there have a null. The search
    starts at the popular users and goes backwards. Each round looks only at the users reached in the last one.
    """
    workspace_root(edges.sparkSession)
    lists = edges.where(F.col("src_user_id") != F.col("dst_user_id")).select(F.col("src_user_id").alias("node"), F.col("dst_user_id").alias("next")).distinct().checkpoint()
    last = top_in_degree(edges).select("node", F.lit(0).cast("long").alias("n_steps")).checkpoint()
    reached, step = last, 0
    while not last.isEmpty():
        step += 1
        # Both sides are written, so the join can split the users who list a popular one.
        new = lists.join(last.select(F.col("node").alias("next")), "next").select("node").distinct().join(reached, "node", "left_anti")
        last = new.select("node", F.lit(step).cast("long").alias("n_steps")).checkpoint()
        reached = reached.unionByName(last)
        if step % 20 == 0:  # long chains: one table for all earlier rounds
            reached = reached.checkpoint()
    nodes = edges.select(F.explode(F.array("src_user_id", "dst_user_id")).alias("node")).distinct()
    return nodes.join(reached, "node", "left")


STEPS_TO_POPULAR_USERS_SQL = """
WITH RECURSIVE n AS (SELECT dst_user_id AS node, count(*) AS degree FROM friendships GROUP BY 1),
e AS (SELECT DISTINCT src_user_id AS s, dst_user_id AS d FROM friendships),
r(node, steps) AS (
    SELECT node, 0 FROM (SELECT node FROM n ORDER BY degree DESC, node LIMIT 10)
    UNION SELECT e.s, r.steps + 1 FROM r JOIN e ON e.d = r.node WHERE r.steps < 30),
a AS (SELECT src_user_id AS node FROM friendships UNION SELECT dst_user_id FROM friendships)
SELECT a.node, CAST(min(r.steps) AS BIGINT) AS n_steps FROM a LEFT JOIN r ON r.node = a.node GROUP BY 1
"""
