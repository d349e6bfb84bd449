"""Self-joins a corpus on the Jaccard similarity of word shingles.

1. Exact duplicates are collapsed into one *text*, which gets a MinHash signature.
2. Texts whose signatures match in a band share an LSH *bucket*.
3. Texts are grouped by anchor (a low-numbered text reachable through their buckets) into *blocks*
   of bounded size, which co-locates most near-duplicates. A *tile* is a block paired with itself
   or with another block that shares a bucket.
4. A task compares the signatures in a tile incrementally and prunes unlikely pairs. Words are
   fetched and compared exactly only for texts that remain in a candidate pair.
5. A tile emits a link count and one spanning edge per text, never the pairs themselves.

Each pair belongs to at most one tile, so per-tile counts can be summed. No task holds more than two
blocks. A group that spans several blocks is first compared with its majority shingles. Texts close
enough to those to be guaranteed links form the group's *core*, which is counted like exact
duplicates and needs no tiles with itself. Only pairs with a text outside the core are compared.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kerbflow.llm import minhash
from kerbflow.llm.annotation import DocumentAnnotator, document_key
from kerbflow.llm.text import text_or_empty, hash128, split_words
from kerbflow.operators.graphs import connected_components
from kerbflow.operators.joins import join_skewed
from kerbflow.session import materialize, materialize_counting

_TILE_KEY = ["low_block", "high_block"]
# A pair at similarity 0.8 matches in 13 bands on average, and in fewer than this once in a million.
_MIN_SHARED_BUCKETS = 2
# Below this similarity, LSH banding would miss more than one pair in 500.
_MIN_THRESHOLD = 0.7
# Texts this close to a core's boundary are excluded, so rounding errors cannot create a link.
_EPSILON = 1e-9


@dataclass(frozen=True)
class JaccardRules:
    """Settings for the Jaccard similarity join.

    Documents are linked if the similarity of their shingles (``shingle_words`` words each) reaches
    ``threshold``. A pair is pruned once the probability of that falls below ``tolerance``. Blocks
    are limited to about ``block_texts`` texts and ``block_words`` words to bound task memory.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6
    block_texts: int = 512
    block_words: int = 500_000

    def __post_init__(self) -> None:
        if not _MIN_THRESHOLD <= self.threshold <= 1:
            raise ValueError(f"the threshold must lie between {_MIN_THRESHOLD} and 1")


def _word_hashes() -> Column:
    return F.transform(
        split_words(F.lower(text_or_empty())), lambda word: F.xxhash64(word)
    )


def _compute_sketches(docs: DataFrame, rules: JaccardRules) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def compute_bands(words: pa.Array) -> pa.Array:
        return minhash.compute_signatures(words, rules.shingle_words)

    words = F.col("words")
    return docs.select(document_key(), _word_hashes().alias("words")).select(
        "doc",
        F.struct(*hash128(words)).alias("fingerprint"),
        F.size(words).alias("n_words"),
        compute_bands(words).alias("bands"),
    )


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct text, with an id, its lowest ``doc`` and a ``copies`` count."""
    return (
        sketches.groupBy("fingerprint", "n_words", "bands")
        .agg(F.min("doc").alias("doc"), F.count("*").alias("copies"))
        .withColumn("text_no", F.monotonically_increasing_id())
    )


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return the members of multi-text buckets, each with its bucket's ``lowest`` text id."""
    entries = texts.select("text_no", F.posexplode("bands")).select(
        "text_no", F.xxhash64("pos", "col").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("text_no").alias("lowest"), F.count("*").alias("members")
    )
    return join_skewed(
        entries, buckets.filter("members > 1").drop("members"), ["bucket"]
    )


def _assign_anchors(shared_buckets: DataFrame) -> DataFrame:
    """Assign each candidate text an ``anchor``, a blocking key that similar texts tend to share.

    The anchor is the lowest text id within two hops through buckets. With only one hop, outliers of
    a large group would get their own anchors, and the whole group would be replicated to each one.
    """
    first_hop = shared_buckets.groupBy("text_no").agg(
        F.min("lowest").alias("via"), F.count("*").alias("count")
    )
    second_hop = first_hop.select(
        F.col("text_no").alias("via"), F.col("via").alias("anchor")
    )
    candidates = first_hop.filter(F.col("count") >= _MIN_SHARED_BUCKETS)
    return join_skewed(candidates, second_hop, ["via"]).select("text_no", "anchor")


def _assign_blocks(members: DataFrame, rules: JaccardRules) -> DataFrame:
    """Hash-partition each (anchor, core) group into ``parts`` blocks and add the ``block`` id."""
    group_key = ["anchor", "core"]
    load = F.greatest(
        F.count("*") / rules.block_texts, F.sum("n_words") / rules.block_words
    )
    block_counts = members.groupBy(group_key).agg(F.ceil(load).alias("parts"))
    block = F.xxhash64(
        "anchor", F.isnull("core"), F.pmod(F.xxhash64("fingerprint"), "parts")
    )
    return join_skewed(members.drop("parts"), block_counts, group_key).withColumn(
        "block", block
    )


def _compute_majority_distances(
    large_groups: DataFrame, rules: JaccardRules
) -> DataFrame:
    """Compute each text's distance (``drift``) to the majority shingles of its anchor's first block."""
    shingle_size = rules.shingle_words

    def compute_centroid(block: pa.Table) -> pa.Table:
        centroid = minhash.majority_shingles(
            block["words"].combine_chunks(), shingle_size
        )
        return pa.table({"anchor": block["anchor"][:1], "centre": [centroid]})

    def compute_distances(block: pa.Table, centroids: pa.Table) -> pa.Table:
        words = block["words"].combine_chunks()
        centroid = centroids["centre"][0].values.to_numpy()
        distances = minhash.drifts(words, shingle_size, centroid, rules.threshold)
        return block.select(["text_no", "anchor"]).append_column("drift", [distances])

    def group_by_block(texts: DataFrame) -> GroupedData:
        columns = ["text_no", "anchor", "block"]
        return (
            texts.select(*columns, _word_hashes())
            .toDF(*columns, "words")
            .groupBy("block")
        )

    first_blocks = (
        large_groups.groupBy("anchor").agg(F.min("block").alias("block")).drop("anchor")
    )
    samples = group_by_block(large_groups.join(first_blocks, "block"))
    centroids = samples.applyInArrow(
        compute_centroid, "anchor bigint, centre array<bigint>"
    )
    blocks = large_groups.select("anchor", F.col("block").alias("for_block")).distinct()
    block_centroids = (
        join_skewed(blocks, centroids, ["anchor"]).drop("anchor").groupBy("for_block")
    )
    cogrouped = group_by_block(large_groups).cogroup(block_centroids)
    return cogrouped.applyInArrow(
        compute_distances, "text_no bigint, anchor bigint, drift double"
    )


def _find_cores(
    distances: DataFrame, rules: JaccardRules, counts_links: bool
) -> DataFrame:
    """Return the texts that are guaranteed to be linked, with their anchor as ``core``.

    When counting links, every pair in a core must be linked. Otherwise, each text only needs a link
    to the most central one, which up to doubles the core's radius.
    """
    min_distances = distances.groupBy("anchor").agg(F.min("drift").alias("least_drift"))
    neighbor_distance = F.col("drift" if counts_links else "least_drift")
    return (
        join_skewed(distances, min_distances, ["anchor"])
        .filter(F.col("drift") + neighbor_distance < 1 - rules.threshold - _EPSILON)
        .select("text_no", F.col("anchor").alias("core"))
    )


def _build_blocks(
    docs: DataFrame, members: DataFrame, rules: JaccardRules, counts_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return ``members`` with ``block`` and ``core`` assigned, and their source texts.

    A block never mixes core and non-core texts. Core detection needs the texts before the tiles do,
    so in that case the members' texts are materialized to avoid reshuffling the whole corpus.
    """
    blocks = _assign_blocks(
        members.withColumn("core", F.lit(None).cast("bigint")), rules
    )
    is_multi_block = F.col("parts") > 1
    blocks, n_multi_block = materialize_counting(blocks, "blocks", is_multi_block)
    sources = docs.select(document_key(), "text").dropDuplicates(["doc"])
    if not n_multi_block:
        return blocks, sources
    candidates = blocks.select("doc", "text_no", "anchor", "block", "parts").join(
        sources, "doc"
    )
    candidates = materialize(candidates, "candidates")
    distances = materialize(
        _compute_majority_distances(candidates.filter(is_multi_block), rules), "drifts"
    )
    cores = _find_cores(distances, rules, counts_links)
    large_groups = (
        blocks.filter(is_multi_block).drop("core").join(cores, "text_no", "left")
    )
    reassigned = materialize(_assign_blocks(large_groups, rules), "blocks")
    return blocks.filter(~is_multi_block).unionByName(reassigned), candidates.select(
        "doc", "text"
    )


def _core_links(blocks: DataFrame) -> DataFrame:
    """Return the links within each core, with the same schema as :func:`_links`."""
    members = blocks.filter(F.isnotnull("core"))
    cores = members.groupBy("core").agg(
        F.sum("copies").alias("all"), F.min("text_no").alias("low")
    )
    links = (F.col("all") - F.col("copies")).alias("links")
    return join_skewed(members, cores, ["core"]).select("text_no", links, "low")


def _replicate_to_tiles(blocks: DataFrame, shared_buckets: DataFrame) -> DataFrame:
    """Replicate each text in ``blocks`` to every tile that includes its block."""
    bucket_blocks = (
        shared_buckets.join(blocks, "text_no")
        .select("bucket", "core", "block")
        .distinct()
    )
    low, high = (
        bucket_blocks.toDF("bucket", f"{side}_core", f"{side}_block")
        for side in ("low", "high")
    )
    # Join to a bucket's cores before its blocks, so pairs within one core are never generated.
    block_core_pairs = join_skewed(low, high.drop("high_block").distinct(), ["bucket"])
    block_core_pairs = block_core_pairs.filter("(low_core = high_core) IS NOT TRUE")
    tiles = join_skewed(block_core_pairs, high, ["bucket", "high_core"]).filter(
        "low_block <= high_block"
    )
    block_id = F.explode(F.array_distinct(F.array(*_TILE_KEY)))
    tile_blocks = tiles.select(_TILE_KEY).distinct().withColumn("block", block_id)
    return blocks.select("block", "text_no", "doc", "copies", "bands").join(
        tile_blocks, "block"
    )


def _find_candidate_pairs(
    tile: pa.Table, min_matches: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs in a tile that remain after pruning."""
    block = tile["block"].to_numpy()
    is_low, is_high = (block == tile[name].to_numpy() for name in _TILE_KEY)
    pairs = np.outer(is_low, is_high)
    left, right = np.nonzero(np.triu(pairs, 1) if is_low[0] and is_high[0] else pairs)
    return minhash.prune_pairs(tile["bands"].combine_chunks(), left, right, min_matches)


def _links(sources: DataFrame, members: DataFrame, rules: JaccardRules) -> DataFrame:
    """Return each linked text's document link count and lowest connected text id, per tile."""
    min_matches = minhash.min_matches_per_step(rules.threshold, rules.tolerance)

    def prune(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        is_candidate[np.concatenate(_find_candidate_pairs(tile, min_matches))] = True
        return tile.filter(is_candidate)

    def verify(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("text_no")
        left, right = _find_candidate_pairs(tile, min_matches)
        words = tile["words"].combine_chunks()
        is_link = (
            minhash.jaccard(words, rules.shingle_words, left, right) >= rules.threshold
        )
        left, right = left[is_link], right[is_link]
        text_no = tile["text_no"].to_numpy()
        copies = tile["copies"].to_numpy()
        links = np.bincount(
            np.append(left, right), copies[np.append(right, left)], len(tile)
        )
        root_ids = text_no[minhash.label_components(len(tile), left, right)]
        result = pa.table(
            {"text_no": text_no, "links": links.astype(np.int64), "low": root_ids}
        )
        return result.filter(links > 0)

    candidates = materialize(
        members.groupBy(_TILE_KEY).applyInArrow(prune, members.schema), "suspects"
    )
    return (
        candidates.join(sources, "doc")
        .select(
            *_TILE_KEY,
            "block",
            "text_no",
            "copies",
            "bands",
            _word_hashes().alias("words"),
        )
        .groupBy(_TILE_KEY)
        .applyInArrow(verify, "text_no bigint, links bigint, low bigint")
    )


def _cluster_documents(
    docs: DataFrame, rules: JaccardRules, counts_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc`` and ``fingerprint``, and each text's connected ``component``.

    If ``counts_links`` is set, the texts also include ``n_links``.
    """
    sketches = materialize(_compute_sketches(docs, rules), "sketches")
    texts = materialize(_deduplicate_texts(sketches), "texts")
    shared_buckets = materialize(_find_shared_buckets(texts), "buckets")
    members = texts.join(_assign_anchors(shared_buckets), "text_no")
    blocks, sources = _build_blocks(docs, members, rules, counts_links)
    tile_links = _links(sources, _replicate_to_tiles(blocks, shared_buckets), rules)
    links = materialize(tile_links.unionByName(_core_links(blocks)), "links")
    edges = links.select(F.lit(0).alias("graph"), F.col("text_no").alias("high"), "low")
    components = connected_components(edges.filter("high > low"), "graph")
    clustered = (
        texts.join(
            links.groupBy("text_no").agg(F.sum("links").alias("links")),
            "text_no",
            "left",
        )
        .join(components.withColumnRenamed("node", "text_no"), "text_no", "left")
        .select(
            "fingerprint",
            "doc",
            "copies",
            F.coalesce("component", "text_no").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    clustered = clustered if counts_links else clustered.drop("n_links")
    return sketches.select("doc", "fingerprint"), materialize(clustered, "classes")


def similarity_classes(
    docs: DataFrame, rules: JaccardRules = JaccardRules()
) -> DataFrame:
    """Annotate ``docs`` with their similarity class and ``n_links``, the count of other similar rows.

    A class is a connected component of ``class_size`` linked rows, and its ``class_id`` is its
    lowest ``doc_id``. Texts are lowercased and split on whitespace. There are no false positives;
    with the default rules, one in 100,000 pairs exactly at the threshold is missed.

    A text with too few words forms a single shingle, so it links only to its exact duplicates.
    Null, empty and blank texts are duplicates of each other, as are repeated rows. The threshold is
    inclusive. ``class_id`` is null only if every id in the class is null. Long texts are compared
    in full. Input columns with conflicting names are overwritten, and empty input returns no rows.
    """
    doc_fingerprints, texts = _cluster_documents(docs, rules, counts_links=True)
    members = join_skewed(
        doc_fingerprints, texts.drop("doc", "copies"), ["fingerprint"]
    )
    classes = members.groupBy("component").agg(
        F.min("doc.doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    doc_classes = join_skewed(
        members.drop("fingerprint").distinct(), classes, ["component"]
    )
    annotator = DocumentAnnotator(docs)
    doc_class = annotator.look_up(doc_classes, document_key())
    return annotator.finish(
        **{name: doc_class[name] for name in ("class_id", "n_links", "class_size")}
    )


def drop_near_duplicates(
    docs: DataFrame, rules: JaccardRules = JaccardRules()
) -> DataFrame:
    """Keep exactly one row per class of :func:`similarity_classes`: the lowest id, nulls first."""
    _, texts = _cluster_documents(docs, rules, counts_links=False)
    annotator = DocumentAnnotator(docs)
    annotator.keep_once(
        texts.groupBy("component").agg(F.min("doc").alias("doc")), document_key()
    )
    return annotator.finish()
