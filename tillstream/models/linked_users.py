"""Group user ids that are linked by shared sessions, directly or transitively.

The groups are the connected components of the user graph, computed by randomised contraction (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). Each iteration merges every node into a neighbour chosen by
hash and drops the resulting self-loops, so the graph shrinks geometrically and even a long chain takes a logarithmic
number of iterations.

All joins on potentially skewed keys, such as a kiosk session shared by many users, are salted.
"""

from pyspark.sql import DataFrame

from tillstream.functions.sql import named_columns
from tillstream.operators.rollups import IN_SESSION
from tillstream.operators.skew import salted_join
from tillstream.scratch import materialize


def user_groups(facts: DataFrame) -> DataFrame:
    """Return each user's ``group_id`` (the group's smallest user id) and ``group_users``, ignoring placeholder ids <= 0."""
    user_sessions = materialize(
        facts.filter("user_id > 0").select("user_id", "user_session").distinct()
    )
    shared_sessions = materialize(
        user_sessions.filter(IN_SESSION)
        .groupBy("user_session")
        .agg(*named_columns(first_user="min(user_id)", last_user="max(user_id)"))
        .filter("first_user < last_user")
    )
    # Link each user to the session's smallest user id, which connects them all with only one edge per user.
    edges = salted_join(
        user_sessions.filter(IN_SESSION), shared_sessions, ["user_session"], "user_id"
    )
    members = materialize(
        connected_components(edges.selectExpr("first_user AS a", "user_id AS b"))
    )
    groups = materialize(
        members.groupBy("component").agg(
            *named_columns(group_id="min(node)", group_users="count(*)")
        )
    )
    linked_users = salted_join(
        members, groups, ["component"], "node"
    ).withColumnRenamed("node", "user_id")
    return (
        user_sessions.select("user_id")
        .distinct()
        .join(linked_users, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(group_users, 1) AS group_users",
        )
    )


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each ``node`` in the edge list (a, b) with its connected ``component``. Self-loops are dropped first."""
    edges = materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.isEmpty():
        return edges.toDF("node", "component")
    neighbourhoods = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    representative_expr = f"min_by(neighbour, xxhash64({seed}, neighbour))"
    representatives = materialize(
        neighbourhoods.groupBy("node").agg(*named_columns(into=representative_expr))
    )
    partly_contracted = materialize(
        salted_join(edges, representatives.toDF("a", "merged_a"), ["a"], "b")
    )
    contracted = salted_join(
        partly_contracted, representatives.toDF("b", "merged_b"), ["b"], "a"
    )
    labels = connected_components(
        contracted.selectExpr("merged_a AS a", "merged_b AS b"), seed + 1
    ).toDF("into", "component")
    labelled = salted_join(representatives, labels, ["into"], "node", "left")
    return labelled.selectExpr("node", "coalesce(component, `into`) AS component")
