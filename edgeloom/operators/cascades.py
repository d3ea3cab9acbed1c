"""A threshold model of adoption among friends and followers, implemented as a vertex program."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators.messaging import VertexProgram, pregel
from edgeloom.operators.social import FOLLOW, FRIEND
from edgeloom.workspace import checkpoint


def simulate_adoption_cascade(
    graph: Graph, initial_adopters: Column, threshold: float = 0.5
) -> DataFrame:
    """Return ``(id, influencers, adopted_round, convinced_by)`` for a well-formed social graph.

    A person's influencers are their friends and the people they follow. The ``initial_adopters``
    adopt in round 0. Others adopt once the fraction of their influencers who have adopted reaches
    ``threshold``; ``convinced_by`` counts those influencers. Null means the person never adopts.
    """
    influence_edges = checkpoint(_build_influence_edges(graph.edges))
    influenced_ids = F.array(
        *(
            F.when(F.col(f"sways_{endpoint}"), F.col(endpoint))
            for endpoint in ("src", "dst")
        )
    )
    influencer_counts = (
        influence_edges.select(F.explode(influenced_ids).alias("id"))
        .groupBy("id")
        .count()
    )
    zero = F.lit(0).cast("long")
    null = F.lit(None).cast("long")
    initial_state = {"influencers": F.zeroifnull("count"), "adopted_round": null}
    vertices = graph.vertices.join(influencer_counts, "id", "left").withColumns(
        initial_state
    )
    vertices = vertices.withColumns(
        {"heard": zero, "heard_in": zero, "eager": initial_adopters}
    )
    final_state = pregel(
        Graph(vertices, influence_edges), build_adoption_program(threshold)
    ).vertices
    convinced_by = F.when(F.isnotnull("adopted_round"), F.col("heard")).alias(
        "convinced_by"
    )
    return final_state.select("id", "influencers", "adopted_round", convinced_by)


def build_adoption_program(threshold: float) -> VertexProgram:
    """Build a vertex program in which each adopter notifies the people they influence once.
    ``heard`` counts the notifications received, and ``heard_in`` is the round of the latest.
    """
    influences_receiver = F.when(F.col("along"), F.col("edge.sways_dst")).otherwise(
        F.col("edge.sways_src")
    )
    is_new_adoption = F.col("sender.adopted_round") >= F.col("receiver.heard_in")
    adopter_count = F.col("heard") + F.col("msg.adopters")
    current_round = F.col("msg.round")
    adopts = F.when(current_round == 0, F.col("eager")).otherwise(
        adopter_count >= threshold * F.col("influencers")
    )
    return VertexProgram(
        initial_message=F.struct(F.lit(0).alias("adopters"), F.lit(0).alias("round")),
        to="both",
        active="either",
        send_if=influences_receiver
        & is_new_adoption
        & F.isnull("receiver.adopted_round"),
        message=F.col("sender.adopted_round") + 1,
        merge=F.struct(F.count("msg").alias("adopters"), F.max("msg").alias("round")),
        update={
            "heard": adopter_count,
            "heard_in": current_round,
            "adopted_round": F.when(adopts, current_round).cast("long"),
        },
    )


def _build_influence_edges(edges: DataFrame) -> DataFrame:
    """Return one edge per pair of people, flagging each endpoint that the other influences."""
    is_friend = F.col("relationship") == FRIEND
    social_edges = edges.filter(F.col("relationship").isin(FRIEND, FOLLOW)).filter(
        "src != dst"
    )
    pairs = social_edges.groupBy(F.least("src", "dst"), F.greatest("src", "dst")).agg(
        F.some(is_friend | (F.col("src") < F.col("dst"))),
        F.some(is_friend | (F.col("src") > F.col("dst"))),
    )
    return pairs.toDF("src", "dst", "sways_src", "sways_dst")
