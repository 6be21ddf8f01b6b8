"""An exact Jaccard self-join over word n-grams, using vertical partitioning (Rong et al., 2017).

:mod:`kerbstone.llm.ngram_order` partitions the global n-gram order into fragments. The overlap of
two documents is counted per fragment and then summed per pair.

Three lossless filters select candidate pairs. Prefix filter: similar documents share one of their
rarest n-grams. Positional filter: their overlap is bounded by the n-grams remaining from that one.
Bitmap filter: the Hamming distance of their parity bitmaps is a lower bound on differing n-grams.

Documents with identical sets are deduplicated before the join. To find groups, the documents that
contain an n-gram are first compared with one leader, and then only across the resulting groups. A
million near-duplicates therefore take about a million comparisons, without missing any edge that
affects the groups.

Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than an n-gram is
treated as a single n-gram. N-grams are compared by 56-bit hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.exact import zero_if_null
from kerbstone.functions.labels import differs, is_true
from kerbstone.llm.ngram_order import (
    PARITY_WORDS,
    NGRAMS_PER_PARTITION,
    split_into_segments,
    summarise_ngram_sets,
)
from kerbstone.toolkit.components import connected_components
from kerbstone.toolkit.skew import find_hot_keys, join_parent, salted_join
from kerbstone.toolkit.workspace import (
    intermediates,
    materialised,
    release_shuffle_files,
)

NGRAM_WORDS = 5
SIMILAR_PERCENT = 80

# Run another leader round while the remaining candidate pairs per index entry exceed this.
_OPEN_PAIRS_PER_ENTRY = 200
_BLOCK_ENTRIES = 500


def find_near_duplicate_groups(
    docs: DataFrame,
    ngram_words: int = NGRAM_WORDS,
    percent: int = SIMILAR_PERCENT,
    part_ngrams: int = NGRAMS_PER_PARTITION,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's minimum id.

    Two documents are connected when their Jaccard similarity is at least ``percent`` percent. A
    null or wordless ``text`` has an empty set and matches nothing; the same applies to a null id.
    Rows with the same id are deduplicated, keeping the maximum text. Other columns are ignored.
    ``part_ngrams`` is the number of n-grams a task holds at once and does not affect the result.
    """
    with intermediates(docs.sparkSession) as keep:
        similarity_join = _PrefixFilterJoin(docs, ngram_words, percent, part_ngrams)
        groups = similarity_join.groups().withColumnRenamed("doc_id", "representative")
        members = join_parent(
            similarity_join.members, groups, "representative", row_id="doc_id"
        )
        component_id = F.coalesce("group", "representative").alias("component_id")
        return keep(members.select("doc_id", "n_shingles", component_id))


def find_similar_pairs(
    docs: DataFrame,
    ngram_words: int = NGRAM_WORDS,
    percent: int = SIMILAR_PERCENT,
    part_ngrams: int = NGRAMS_PER_PARTITION,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct n-gram sets, and the member documents of each set.

    The pairs have representative ids ``source`` < ``target``, ``overlap`` and ``jaccard``. The
    members have ``doc_id``, ``n_shingles`` and ``representative``. The pair count is quadratic in
    the size of a near-duplicate group. See :func:`find_near_duplicate_groups` for matching rules.
    """
    with intermediates(docs.sparkSession) as keep:
        similarity_join = _PrefixFilterJoin(docs, ngram_words, percent, part_ngrams)
        singleton_entries = similarity_join.entries.withColumn("group", F.col("doc_id"))
        return keep(
            similarity_join.links(
                similarity_join.pairs_across_groups(
                    _filter_candidate_entries(singleton_entries)
                )
            )
        ), keep(similarity_join.members)


def drop_near_duplicates(
    docs: DataFrame, ngram_words: int = NGRAM_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Return the minimum-id rows of each :func:`find_near_duplicate_groups` group, unchanged.

    Rows with the same id and text are deduplicated deterministically.
    """
    groups = find_near_duplicate_groups(docs, ngram_words, percent)
    # ``groups`` has one row per id, so this avoids a second shuffle of the texts if ids are unique.
    if docs.count() > groups.count():
        docs = _drop_exact_duplicates(docs)
    duplicate_ids = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    # Force a sort-merge join: these ids grow with the corpus, so they must not be broadcast.
    return docs.join(
        duplicate_ids.hint("merge"), docs["doc_id"] == duplicate_ids["doc_id"], "anti"
    )


class _PrefixFilterJoin:
    """A self-join over corpus segments, with an inverted index (``entries``) of prefix n-grams."""

    def __init__(
        self, docs: DataFrame, ngram_words: int, percent: int, part_ngrams: int
    ):
        if ngram_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "Choose n-grams of at least one word and a percentage from 1 to 100"
            )
        self.percent = percent
        docs, ngram_sets = _ensure_one_set_per_id(docs, ngram_words, part_ngrams)
        self.members = materialised(_assign_representatives(ngram_sets))

        min_overlap = F.expr(f"(size * {percent:d} + 99) div 100")
        representatives = (
            self.members.filter(F.col("doc_id") == F.col("representative"))
            .select("doc_id", F.col("n_shingles").alias("size"))
            .withColumn("least_shared", min_overlap)
        )
        self.segments = split_into_segments(
            docs, ngram_sets, representatives, ngram_words, part_ngrams
        )
        release_shuffle_files(docs.sparkSession)

        prefix_ngrams = F.slice(
            "ngrams", 1, (F.col("rest") - min_overlap + 1).cast("int")
        )
        previous_ngrams = F.array_prepend("ngram", F.lit(None).cast("long"))
        with_previous = F.arrays_zip("ngram", previous_ngrams.alias("previous"))
        self.entries = (
            self.segments.filter(F.col("rest") >= min_overlap)
            .withColumn("ngram", prefix_ngrams)
            .select(
                "doc_id",
                "size",
                "rest",
                F.posexplode(with_previous).alias("offset", "entry"),
            )
            .select(
                "entry.*",
                "doc_id",
                "size",
                (F.col("rest") - F.col("offset")).alias("rest"),
            )
            .filter(F.col("ngram").isNotNull())
        )
        centrality = F.sum(F.col("fragment") * F.size("ngrams")) / F.max("size")
        self.profiles = materialised(
            self.segments.groupBy("doc_id", "parity").agg(
                F.max("rest").alias("shared"), centrality.alias("centrality")
            )
        )

    def groups(self) -> DataFrame:
        """Return the ``group`` (its component's minimum id) of each representative with an edge."""
        leader_priorities = self.profiles.select(
            "doc_id", "centrality", F.lit(True).alias("outsider")
        )
        entries = self.entries.join(leader_priorities, "doc_id")
        edges, previous_pair_count = None, float("inf")
        while True:
            entries_with_leaders = materialised(self._with_leaders(entries))
            new_edges = self.links(
                self._pairs_with_leaders(entries_with_leaders)
            ).select("source", "target")
            groups = _find_connected_components(
                new_edges if edges is None else new_edges.union(edges)
            )
            edges = groups.toDF("source", "target")
            # Drop each leader's entry: it has been compared with all documents for that n-gram.
            entries = _filter_candidate_entries(
                entries_with_leaders.filter(F.col("doc_id") != F.col("leader.doc_id"))
                .drop("leader")
                .join(groups, "doc_id", "left")
                .withColumn("group", F.coalesce("group", "doc_id"))
            )
            pair_count, entry_count = entries.agg(
                F.sum("outsiders"), F.count("*")
            ).first()
            if not entry_count:
                return groups
            if (
                not _OPEN_PAIRS_PER_ENTRY * entry_count
                < pair_count
                < 0.9 * previous_pair_count
            ):
                break
            previous_pair_count = pair_count

        new_edges = materialised(self.links(self.pairs_across_groups(entries)))
        if new_edges.isEmpty():
            return groups
        return _find_connected_components(
            new_edges.select("source", "target").union(edges)
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Sum each candidate pair's overlap across fragments and keep those meeting the threshold."""
        pairs = materialised(pairs.distinct())
        segments = self.segments.select("doc_id", "size", "fragment", "ngrams")
        sources = segments.toDF("source", "source_size", "fragment", "source_ngrams")
        targets = segments.toDF("target", "target_size", "fragment", "target_ngrams")
        segment_pairs = salted_join(
            join_parent(pairs, sources, "source", row_id="target", how="inner"),
            targets,
            ["target", "fragment"],
            "inner",
            find_hot_keys(pairs, ["target"], row_id="source"),
        )
        total_size = (F.col("source_size") + F.col("target_size")).alias("sizes")
        fragment_overlap = F.size(F.array_intersect("source_ngrams", "target_ngrams"))
        return (
            segment_pairs.groupBy("source", "target", total_size)
            .agg(F.sum(fragment_overlap).alias("overlap"))
            .filter(self._suffices(F.col("overlap"), F.col("sizes")))
            .select(
                F.least("source", "target").alias("source"),
                F.greatest("source", "target").alias("target"),
                "overlap",
                (F.col("overlap") / (F.col("sizes") - F.col("overlap"))).alias(
                    "jaccard"
                ),
            )
        )

    def pairs_across_groups(self, entries: DataFrame) -> DataFrame:
        """Return the cross-group candidate pairs that pass the positional and bitmap filters.

        ``entries`` comes from :func:`_filter_candidate_entries`. Only ``outsider`` entries are on
        the probe side, so the largest cluster of an n-gram is never joined with itself. Both sides
        are split into blocks to spread the work for a skewed n-gram across tasks.
        """
        # Unpack the bitmap words into columns to keep the generated join code small enough to compile.
        parity_columns = {
            f"parity_{i}": zero_if_null(F.col("parity")[i]) for i in range(PARITY_WORDS)
        }
        profiles = self.profiles.withColumns(parity_columns).select(
            "doc_id", "shared", *parity_columns
        )
        entries = entries.join(profiles, "doc_id")
        join_keys = ["ngram", "row", "column"]
        num_partitions = int(
            entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

        def assign_block(count_column: str) -> Column:
            return F.pmod(
                F.xxhash64("doc_id"), F.ceil(F.col(count_column) / _BLOCK_ENTRIES)
            )

        def explode_blocks(count_column: str) -> Column:
            return F.explode(
                F.sequence(F.lit(0), F.ceil(F.col(count_column) / _BLOCK_ENTRIES) - 1)
            )

        probe_entries = entries.filter("outsider").withColumns(
            {"row": assign_block("outsiders"), "column": explode_blocks("holders")}
        )
        index_entries = entries.withColumns(
            {"row": explode_blocks("outsiders"), "column": assign_block("holders")}
        )
        hamming_distance = F.expr(
            " + ".join(f"bit_count(a.{name} ^ b.{name})" for name in parity_columns)
        )
        overlap_bound = F.shiftright(
            F.col("a.shared") + F.col("b.shared") - hamming_distance, 1
        )
        total_size = F.col("a.size") + F.col("b.size")
        return (
            probe_entries.repartition(num_partitions, *join_keys)
            .alias("a")
            .join(
                index_entries.repartition(num_partitions, *join_keys).alias("b"),
                join_keys,
            )
            .filter(
                (F.col("a.group") != F.col("b.group"))
                & ~is_true(F.col("a.previous") == F.col("b.previous"))
                & (~F.col("b.outsider") | (F.col("a.doc_id") < F.col("b.doc_id")))
                & self._suffices(F.least("a.rest", "b.rest"), total_size)
                & self._suffices(overlap_bound, total_size)
            )
            .select(
                F.least("a.doc_id", "b.doc_id").alias("source"),
                F.greatest("a.doc_id", "b.doc_id").alias("target"),
            )
        )

    def _with_leaders(self, entries: DataFrame) -> DataFrame:
        """Add each n-gram's ``leader`` to the entries that could match another document.

        The leader is the ``outsider`` with the most frequent n-grams, which makes it the likely
        original among near-duplicates.
        """
        candidate = F.struct("outsider", "centrality", "doc_id", "size", "rest")
        leaders = (
            entries.groupBy("ngram")
            .agg(F.max(candidate), F.min("size"), F.count("*"))
            .toDF("ngram", "leader", "smallest", "holders")
            .filter(F.col("holders") > 1)
        )
        base_entries = entries.select(
            "ngram", "previous", "doc_id", "size", "rest", "centrality"
        )
        return (
            join_parent(
                base_entries,
                materialised(leaders),
                "ngram",
                row_id="doc_id",
                how="inner",
            )
            .filter(self._suffices(F.col("rest"), F.col("size") + F.col("smallest")))
            .select(*base_entries.columns, "leader")
        )

    def _pairs_with_leaders(self, entries_with_leaders: DataFrame) -> DataFrame:
        can_meet_threshold = self._suffices(
            F.least("rest", "leader.rest"), F.col("size") + F.col("leader.size")
        )
        return entries_with_leaders.filter(
            (F.col("doc_id") != F.col("leader.doc_id")) & can_meet_threshold
        ).select(
            F.col("doc_id").alias("source"), F.col("leader.doc_id").alias("target")
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return 100 * overlap >= self.percent * (total_size - overlap)


def _drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    hashed_rows = docs.select(
        "doc_id", F.md5("text").alias("digest"), F.struct("*").alias("row")
    )
    canonical_row = F.min_by("row", F.xxhash64(F.to_json("row")))
    return (
        hashed_rows.groupBy("doc_id", "digest")
        .agg(canonical_row.alias("row"))
        .select("row.*")
    )


def _ensure_one_set_per_id(
    docs: DataFrame, ngram_words: int, part_ngrams: int
) -> tuple[DataFrame, DataFrame]:
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ngram_sets = summarise_ngram_sets(docs, ngram_words, part_ngrams)
    if ngram_sets.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs, ngram_sets
    docs = docs.groupBy("doc_id").agg(F.max("text").alias("text"))
    return docs, summarise_ngram_sets(docs, ngram_words, part_ngrams)


def _assign_representatives(ngram_sets: DataFrame) -> DataFrame:
    """Assign each document a ``representative``, the minimum id with an identical n-gram set."""
    duplicate_sets = (
        ngram_sets.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("doc_id").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    representative = F.when(F.col("first_id") < F.col("doc_id"), F.col("first_id"))
    return join_parent(
        ngram_sets, materialised(duplicate_sets), "digest", row_id="doc_id"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        representative.otherwise(F.col("doc_id")).alias("representative"),
    )


def _filter_candidate_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries of n-grams whose documents still need to be compared.

    Documents in the same group need no comparison, nor do those already paired under the same
    previous n-gram. ``outsider`` flags the entries outside the n-gram's largest such cluster.
    """
    ngram_stats = (
        entries.select(
            "ngram", F.posexplode(F.array("group", "previous")).alias("kind", "party")
        )
        .dropna()
        .groupBy("ngram", "kind", "party")
        .count()
        .groupBy("ngram")
        .agg(
            F.sum(F.when(F.col("kind") == 0, F.col("count"))).alias("holders"),
            F.max(F.struct("count", "kind", "party")).alias("largest"),
        )
        .withColumn("outsiders", F.col("holders") - F.col("largest.count"))
        .filter(F.col("outsiders") > 0)
    )
    cluster_key = F.array("group", "previous")[F.col("largest.kind")]
    return materialised(
        join_parent(
            entries, materialised(ngram_stats), "ngram", row_id="doc_id", how="inner"
        )
        .withColumn("outsider", differs(cluster_key, "largest.party"))
        .drop("largest")
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    labels = connected_components(edges)
    min_node_ids = labels.groupBy("component").agg(F.min("node").alias("group"))
    labelled_nodes = join_parent(labels, min_node_ids, "component", row_id="node")
    return materialised(labelled_nodes.select(F.col("node").alias("doc_id"), "group"))
