"""Cluster near-duplicates: sketch, generate candidates, verify and find connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.near_duplicates.crowds import find_component_edges
from coursemill.llm.near_duplicates.forest import find_neighbours, sketch
from coursemill.llm.near_duplicates.shingles import Similarity
from coursemill.llm.tables import join_on_doc_id, store
from coursemill.operators.graphs import connected_components
from coursemill.operators.joins import skew_join

DEFAULT_SIMILARITY = Similarity(width=5, percent=75)


def find_components(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    capacity: int = 6,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Label each ``doc_id, text`` row with the smallest id in its near-duplicate component.

    Returns ``doc_id, n_shingles, component_id`` and ``kept``, which flags the smallest id itself.
    Identical shingle sets are deduplicated before the search, and only texts with a candidate
    neighbour are reread. ``capacity`` is the size above which an LSH bucket is oversized
    (``crowded``), and ``block_shingles`` is the block size for comparing documents in such buckets.
    Both affect performance only, not the result.

    Texts are never truncated. Rows with a null text, no words or a null id match nothing and are
    kept. Rows that share an id must have the same text, and each gets an output row. Other columns
    are ignored, and empty input produces empty output.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = store(docs.select("doc_id", sketch("text", similarity).alias("sketch")))
    sketches = sketches.select("doc_id", "sketch.*")
    valid_sketches = sketches.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
    unique_sketches = store(
        valid_sketches.groupBy("digest", "signature").agg(
            F.min("doc_id").alias("doc_id")
        )
    )

    neighbours = store(find_neighbours(unique_sketches, capacity))
    texts = store(join_on_doc_id(docs, neighbours.select("doc_id", "crowded"), "inner"))
    initial_components = connected_components(
        store(_verify_candidate_pairs(neighbours, texts, similarity))
    )
    oversized_bucket_docs = _with_component(
        texts.filter("crowded"), "doc_id", initial_components
    )
    component_merges = connected_components(
        store(find_component_edges(oversized_bucket_docs, similarity, block_shingles))
    )
    remapped_nodes = _with_component(
        initial_components.withColumnRenamed("component", "early"),
        "early",
        component_merges,
    )
    components = remapped_nodes.select("node", "component").union(component_merges)

    components_by_digest = _with_component(
        unique_sketches.select("digest", "doc_id"), "doc_id", components
    ).drop("doc_id")
    return skew_join(sketches, components_by_digest, ["digest"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "if(component < doc_id, component, doc_id) AS component_id",
        "(component < doc_id) IS NOT TRUE AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the rows that :func:`find_components` flags as ``kept``, preserving all columns.

    Rows with the same id and text are also deduplicated. Rows with no words or a null id are
    always kept.
    """
    components = find_components(docs, similarity).filter(
        "doc_id IS NOT NULL AND n_shingles > 0"
    )
    duplicates = store(
        components.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = join_on_doc_id(docs, duplicates.select("doc_id"), "left_anti").to(
        docs.schema
    )
    if (repeated_ids := duplicates.filter("kept").select("doc_id")).isEmpty():
        return unique_docs
    deduplicated_docs = join_on_doc_id(docs, repeated_ids, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return unique_docs.union(deduplicated_docs.to(docs.schema))


def _verify_candidate_pairs(
    neighbours: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    pairs = neighbours.selectExpr("doc_id", "explode(neighbours) AS other")
    pairs = pairs.selectExpr(
        "least(doc_id, other) AS low", "greatest(doc_id, other) AS high"
    )
    pairs = pairs.distinct()
    for side in ("low", "high"):
        pairs = skew_join(
            pairs, texts.select("doc_id", "text").toDF(side, f"{side}_text"), [side]
        )
    return pairs.filter(similarity.links("low_text", "high_text")).select("low", "high")


def _with_component(df: DataFrame, join_key: str, components: DataFrame) -> DataFrame:
    """Add each row's ``component``, defaulting to its ``join_key`` value if it has no edges."""
    joined = skew_join(
        df, components.withColumnRenamed("node", join_key), [join_key], "left"
    )
    return joined.withColumn("component", F.coalesce("component", join_key))
