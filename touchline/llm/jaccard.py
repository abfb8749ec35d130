"""Find near-duplicate pairs (links) and groups by exact Jaccard similarity of word shingles.

A single signature tree over the whole corpus would saturate its upper bitmaps, so Spark first
partitions the shingle sets into small blocks, using steps that provably lose no linked pair:

1. Documents with identical sets are deduplicated to one set.
2. Sets that share too few shingles with the rest of the corpus are pruned.
3. Prefix filtering: two linked sets must share one of their rarest shingles. All sets with that
   shingle in their prefix are assigned to the block (`home`) of the smallest set id among them.

Each block is then self-joined using a signature tree. `similarity_join` returns every link, while
`near_duplicate_groups` returns only the connected components, which stays cheap however many links
they contain.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from touchline.llm.components import connected_components
from touchline.llm.fingerprints import find_shared_fingerprints
from touchline.llm.frames import (
    with_document_keys,
    join_lookup,
    materialize,
    text_key,
    sanitize_text,
    with_computed_columns,
)
from touchline.llm.signature_tree import SignatureTree
from touchline.llm.texts import (
    Ragged,
    run_starts,
    sequence_hashes,
    window_hashes,
    word_hashes,
)
from touchline.operators.joins import attach

# A shingle in at most this many sets is rare, and rare shingles are ordered by their hash alone.
_RARE_SHINGLE_THRESHOLD = 4
# Approximate number of sets replicated to every tile of a split block to connect the tiles.
_NUM_REPRESENTATIVES = 32
_LINKS_PER_BATCH = 50_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width and Jaccard threshold. `tile_shingles` affects only task size, not results."""

    shingle_words: int = 5
    percent: int = 75
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be 1 to 100 percent."
            )


@dataclass(frozen=True)
class SimilarityJoin:
    """Result of a similarity self-join. Links between documents with identical sets are implicit.

    `members` has one row per document: `doc_id`, `text_key`, `n_shingles`, and the `set_id` it
    shares with its duplicates. `links` has one row per linked pair of distinct sets: the smaller
    `set_id`, the `other_set_id`, their `overlap` in shingles and their `jaccard` similarity.
    """

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return `members` with `n_links`, the number of other linked rows, including duplicates."""
        member_counts = self.members.where("n_shingles > 0").groupBy("set_id").count()
        directed_links = self.links.selectExpr(
            "stack(2, set_id, other_set_id, other_set_id, set_id) AS (own, set_id)"
        )
        neighbour_counts = attach(
            directed_links, member_counts, ["set_id"], "inner"
        ).selectExpr("own AS set_id", "count")
        totals = (
            neighbour_counts.union(member_counts)
            .groupBy("set_id")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        return attach(self.members, totals, ["set_id"]).fillna(0, "n_links")


def similarity_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoin:
    """Self-join `docs` on similarity. See `near_duplicate_groups` for shingling and edge cases.

    Duplicate rows link to each other, and null or blank texts have no links. Memory per task is
    bounded, but the number of links grows quadratically with the number of distinct near duplicates.
    """
    members, sets, block_members = _prepare_candidates(docs, config)
    assignments = join_lookup(
        block_members, _multi_member_blocks(block_members, config), ["home"], "inner"
    ).withColumns(
        {
            "tile": pmod("set_id", col("tiles")),
            "met": explode(_tile_ids("tiles", lit(True))),
        }
    )
    links = _tile_pair_links(sets, assignments, config.percent)
    return SimilarityJoin(members, materialize(links, "links"))


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of `docs` to a group of near duplicates.

    The columns are `doc_id`, `text_key`, `n_shingles`, `component_id` and `is_first`.

    A document's set is its distinct shingles after ASCII lower-casing; a text shorter than the
    shingle width forms one shingle. `component_id` is the smallest `doc_id` in the connected
    component, and `is_first` marks that document. Shingles and sets are compared by 64-bit hashes.

    A null or blank text has no shingles and forms its own group. Rows that share a `doc_id` are
    each grouped by their own text, and `component_id` is null only if every member's `doc_id` is
    null. Other columns are ignored, and empty input gives an empty result.
    """
    members, sets, block_members = _prepare_candidates(docs, config)
    roots = _find_components(sets, block_members, config)

    grouped = join_lookup(
        members, roots.withColumnRenamed("node", "set_id"), ["set_id"]
    )
    grouped = grouped.withColumn("root", coalesce("root", "set_id"))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    first_per_group = grouped.groupBy("root").agg(F.min(sort_key).alias("first"))
    first_key = when(col("n_shingles") == 0, sort_key).otherwise(col("first"))
    return attach(grouped, first_per_group, ["root"]).select(
        "doc_id",
        "text_key",
        "n_shingles",
        first_key["doc_id"].alias("component_id"),
        (first_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row from each group of near duplicates, with all its columns.

    The row with the smallest `doc_id` is kept exactly once, even if it is repeated in the input.
    Texts without words are never treated as duplicates, so they are all kept.
    """
    join_keys = ["doc_id", "text_key"]
    groups = near_duplicate_groups(docs, config).where(col("n_shingles") > 0)
    key_counts = groups.groupBy(*join_keys, "is_first").count()
    duplicate_keys = materialize(
        key_counts.where(~col("is_first") | (col("count") > 1)), "surplus"
    )
    deduplicated = join_lookup(
        with_document_keys(docs), duplicate_keys, join_keys, "left_anti"
    )
    if not (repeated_first_keys := duplicate_keys.where("is_first")).isEmpty():
        first_rows = join_lookup(
            with_document_keys(docs), repeated_first_keys, join_keys, "left_semi"
        ).dropDuplicates(join_keys)
        deduplicated = deduplicated.unionByName(first_rows)
    return deduplicated.select("row.*")


def _prepare_candidates(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document-to-set mapping, the candidate sets, and their block assignments."""
    texts = docs.select("doc_id", text_key().alias("text_key"), "text")
    with_metadata = _with_shingle_metadata(
        texts, config.shingle_words, with_shingles=False
    )
    members = materialize(with_metadata.drop("text"), "members")
    sets = materialize(_candidate_sets(texts, members, config), "sets")
    return members, sets, materialize(_assign_blocks(sets, config), "homes")


def _shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    words = word_hashes(pc.ascii_lower(texts))
    windows = window_hashes(words, width)
    is_short = (words.sizes > 0) & (words.sizes < width)
    short_text_words = Ragged.of_sizes(
        words.values[np.repeat(is_short, words.sizes)], words.sizes[is_short]
    )
    hashes = np.insert(
        windows.values, windows.bounds[:-1][is_short], sequence_hashes(short_text_words)
    )
    shingles = Ragged.of_sizes(hashes.view(np.int64), windows.sizes + is_short)
    for text_shingles in np.split(shingles.values, shingles.bounds[1:-1]):
        text_shingles.sort()
    distinct_mask = run_starts(shingles.values, shingles.rows())
    return Ragged.of_sizes(
        shingles.values[distinct_mask], shingles.totals(distinct_mask)
    )


def _with_shingle_metadata(
    texts: DataFrame, width: int, with_shingles: bool
) -> DataFrame:
    """Add each text's `set_id` and `n_shingles`, and optionally its `shingles`."""

    def compute_metadata(batch: pa.Array) -> tuple:
        sets = _shingle_sets(batch, width)
        shingles = pa.ListArray.from_arrays(sets.bounds.astype(np.int32), sets.values)
        return sequence_hashes(sets).view(np.int64), sets.sizes, shingles

    schema_ddl = "set_id long, n_shingles long" + (
        ", shingles array<long>" if with_shingles else ""
    )
    return with_computed_columns(
        texts, sanitize_text(), schema_ddl, lambda: compute_metadata
    )


def _candidate_sets(
    texts: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct sets that share enough shingles with other sets to be link candidates."""
    width = config.shingle_words

    def build_postings(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sets = _shingle_sets(batch, width)
        return sets.values, np.repeat(sequence_hashes(sets), sets.sizes)

    total_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    matches = find_shared_fingerprints(texts, build_postings, total_shingles).where(
        "holder != partner"
    )
    # Pick one document per set, so that shingles are not recomputed for every duplicate.
    candidates = (
        matches.select(col("holder").alias("set_id"), "shared")
        .unionByName(members, allowMissingColumns=True)
        .groupBy("set_id")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (100 * F.sum("shared") >= config.percent * F.max("n_shingles")).alias(
                "hopeful"
            ),
        )
        .where("hopeful")
    )
    candidate_texts = join_lookup(
        texts,
        materialize(candidates.select("doc_id"), "hopeful"),
        ["doc_id"],
        "left_semi",
    )
    sets = _with_shingle_metadata(
        candidate_texts.select("text"), width, with_shingles=True
    ).drop("text")
    return sets.dropDuplicates(["set_id"])


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: enough of its rarest shingles that any linked set must share one.

    `reach` is the maximum size of a linked set, assuming this shingle is the rarest one that the
    two sets have in common.
    """
    shingles = sets.select("set_id", explode("shingles").alias("shingle"))
    common_shingles = (
        shingles.groupBy("shingle")
        .count()
        .where(col("count") > _RARE_SHINGLE_THRESHOLD)
    )
    common_by_set = join_lookup(
        shingles, materialize(common_shingles, "common"), ["shingle"], "inner"
    ).groupBy("set_id")
    by_frequency = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    sets = sets.join(common_by_set.agg(by_frequency.alias("common")), "set_id", "left")

    size = col("n_shingles")
    common_suffix = coalesce("common", array())
    rarest_first = concat(array_except("shingles", common_suffix), common_suffix)
    prefix_length = (size - ceil(percent * size / 100) + 1).cast("int")
    prefix = posexplode(F.slice(rarest_first, 1, prefix_length)).alias(
        "place", "shingle"
    )
    max_partner_size = floor((size - col("place")) * (100 + percent) / percent) - size
    return (
        sets.select("set_id", size, prefix)
        .withColumn("reach", max_partner_size)
        .drop("place")
    )


def _assign_blocks(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `home` (block id), `set_id` and `n_shingles` rows. Any linked pair shares a block."""
    prefixes = materialize(_prefixes(sets, config.percent), "prefixes")
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("set_id").alias("home"),
        F.min("n_shingles").alias("least_size"),
        F.max("reach").alias("most_reach"),
        count("*").alias("holders"),
    )
    return (
        attach(prefixes, shingle_stats.where("holders > 1"), ["shingle"], "inner")
        .where("reach >= least_size AND n_shingles <= most_reach")
        .select("home", "set_id", "n_shingles")
        .distinct()
    )


def _multi_member_blocks(
    block_members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return blocks of two or more sets, with their set count (`residents`) and number of `tiles`."""
    blocks = block_members.groupBy("home").agg(
        count("*").alias("residents"), _tile_count(config).alias("tiles")
    )
    return materialize(blocks.where("residents > 1"), "home-sizes")


def _find_components(
    sets: DataFrame, block_members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each `node` to its `root`, the smallest set id in its connected component.

    Blocks too large for one task are split into tiles. A first pass joins within each tile, which
    connects nearly all of a large cluster of near duplicates. A second pass compares only the sets
    outside the block's largest component against the other tiles.
    """
    blocks = _multi_member_blocks(block_members, config)
    block_members = join_lookup(block_members, blocks, ["home"], "inner")
    is_representative = (
        pmod(xxhash64("set_id", "home"), col("residents")) < _NUM_REPRESENTATIVES
    )
    assignments = block_members.withColumn(
        "tile", explode(_tile_ids("tiles", everywhere=is_representative))
    )
    roots = connected_components(
        _tile_links(sets, assignments, ["home", "tile"], config.percent)
    )
    if blocks.where("tiles > 1").isEmpty():
        return roots
    assignments = _assign_outlier_tiles(block_members.where("tiles > 1"), roots, config)
    outlier_links = _tile_links(
        sets, assignments, ["home", "tile", "stray_tile"], config.percent
    )
    return connected_components(roots.unionByName(outlier_links))


def _assign_outlier_tiles(
    block_members: DataFrame, roots: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Co-locate each set outside its block's largest component with every other set in the block."""
    labelled = join_lookup(
        block_members, roots.withColumnRenamed("node", "set_id"), ["set_id"]
    )
    labelled = labelled.withColumn("root", coalesce("root", "set_id"))
    component_sizes = labelled.groupBy("home", "root").agg(
        F.sum("n_shingles").alias("n_shingles")
    )
    blocks = component_sizes.groupBy("home").agg(
        F.max(struct("n_shingles", "root"))["root"].alias("main"),
        _tile_count(config, without=F.max("n_shingles")).alias("stray_tiles"),
    )
    labelled = join_lookup(
        labelled,
        materialize(blocks.where("stray_tiles > 0"), "strays"),
        ["home"],
        "inner",
    )

    def assign_tiles(df: DataFrame, as_outlier: bool) -> DataFrame:
        df = df.withColumn("tile", explode(_tile_ids("tiles", lit(as_outlier))))
        return df.withColumn(
            "stray_tile", explode(_tile_ids("stray_tiles", lit(not as_outlier)))
        )

    return (
        assign_tiles(labelled, False)
        .union(assign_tiles(labelled.where("root != main"), True))
        .distinct()
    )


def _tile_count(config: SimilarityConfig, without: Column | int = 0) -> Column:
    return ceil((F.sum("n_shingles") - without) / config.tile_shingles)


def _tile_ids(count_col: str, everywhere: Column) -> Column:
    """Return all tile ids if `everywhere` is true, otherwise only `set_id` modulo the tile count."""
    own_tile = array(pmod("set_id", col(count_col)))
    return when(everywhere, sequence(lit(0), col(count_col) - 1)).otherwise(own_tile)


def _tile_links(
    sets: DataFrame, assignments: DataFrame, tile_keys: list[str], percent: int
) -> DataFrame:
    """Self-join each tile with a signature tree, linking each set to its group's smallest set id."""

    def link_to_roots(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        groups = _build_signature_tree(table, percent).groups()
        min_ids = ids.copy()
        np.minimum.at(min_ids, groups, ids)
        is_non_root = ids != min_ids[groups]
        return pa.table(
            {"node": ids[is_non_root], "root": min_ids[groups][is_non_root]}
        )

    tiled_sets = assignments.select(*tile_keys, "set_id").join(
        sets.select("set_id", "shingles"), "set_id"
    )
    return tiled_sets.groupBy(*tile_keys).applyInArrow(
        link_to_roots, "node long, root long"
    )


def _tile_pair_links(
    sets: DataFrame, assignments: DataFrame, percent: int
) -> DataFrame:
    """Find all links within each tile and between each pair of tiles (`tile`, `met`) in a block."""

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        ids = table["set_id"].to_numpy()
        sizes = table["n_shingles"].to_numpy()
        tile = table["tile"].to_numpy()
        other_tile = table["met"].to_numpy()
        tree = _build_signature_tree(table, percent)
        links = (
            tree.links()
            if tile[0] == other_tile[0]
            else tree.links_from(tile < other_tile)
        )
        while chunk := list(islice(links, _LINKS_PER_BATCH)):
            left, right, overlap = np.array(chunk).T
            yield pa.record_batch(
                {
                    "set_id": np.minimum(ids[left], ids[right]),
                    "other_set_id": np.maximum(ids[left], ids[right]),
                    "overlap": overlap,
                    "jaccard": overlap / (sizes[left] + sizes[right] - overlap),
                }
            )

    tile_pair_cols = {"low": least("tile", "met"), "high": greatest("tile", "met")}
    tiled_sets = (
        assignments.select("home", "tile", "met", "set_id")
        .withColumns(tile_pair_cols)
        .join(sets, "set_id")
    )
    schema = "set_id long, other_set_id long, overlap long, jaccard double"
    # Deduplicate, because a pair that shares several blocks is found once in each.
    return (
        tiled_sets.groupBy("home", *tile_pair_cols)
        .applyInArrow(find_links, schema)
        .distinct()
    )


def _build_signature_tree(table: pa.Table, percent: int) -> SignatureTree:
    shingle_lists = table["shingles"].combine_chunks()
    shingles = Ragged.of_sizes(
        shingle_lists.flatten().to_numpy(), shingle_lists.value_lengths().to_numpy()
    )
    return SignatureTree(shingles, percent)
