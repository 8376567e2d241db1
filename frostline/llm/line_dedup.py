"""Remove near-duplicate lines with an exact set-similarity join. Uses only built-in Spark functions.

1. Deduplicate identical lines, keeping the first occurrence. Lines are stored as text, which takes less disk
   than their word hashes.
2. Count word frequencies over the distinct lines, and sort each line's word set by ascending frequency.
3. Self-join lines on their prefix *signatures*: single tokens for rare words, token pairs for the rest. Length,
   positional and bitmap filters reduce the matches to a few *candidates*.
4. Verify each candidate against the representative lines of its signatures, which resolves a large cluster of near
   duplicates in linear time. Only unresolved lines are compared with all their earlier candidates.

The filters produce no false negatives, and similarity is verified on the full sets.
Words are compared by 64-bit hashes.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline import storage
from frostline.functions import select_with_pushdown_barrier, exprs
from frostline.llm import skew
from frostline.llm.corpus import DOC_KEY, Corpus, replace_text
from frostline.llm.set_filters import LEVELS_PER_DOUBLING, JaccardThreshold
from frostline.operators.joins import estimate_size_bytes, get_shuffle_partitions
from frostline.session import defaults

SIMILARITY = 0.8

# Words are counted in a sketch of 2 ** CELL_BITS hash cells, whose frequency levels are broadcast to every task.
# The sketch uses one byte per cell, because it is randomly accessed for every word and should fit in the CPU cache.
CELL_BITS = 20

# For filtering, a word's *token* is an int with its cell's level in the high bits and hash bits in the rest, so most
# words in a cell remain distinct. Token collisions add a few candidates but never lose a match.
_WORD_BITS = 24

# Target input size per counting task. Each task shuffles a row for nearly every cell, regardless of how much it reads.
_COUNTED_BYTES = 256 * 1024**2

# Spark's first-level aggregation hash map is faster than its fallback map, so size it to hold every cell.
_COUNTING = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(CELL_BITS)}

# Words at least this frequent are joined only in pairs. Otherwise the candidates per line would grow with the corpus.
PAIRED_COUNT = 1024

# Signature width in bits. The higher bits of the join key hold the salt.
_SIGNATURE_BITS = 46

# Each word flips one of 128 bits, so the Hamming distance of two bitmaps is a lower bound on the number of differing words
# (Sandes, Teodoro and Melo 2020, "Bitmap filter: speeding up exact set similarity joins with bitwise operations").
# The first 64 bits are reserved for words with a relative frequency below _RARE_SHARE, about half of the corpus.
_BITMAP = ["rare_bits", "common_bits"]
_RARE_SHARE = 2**-14

# Maximum size of the candidate Bloom filter, in longs. A fuller filter passes more false positives to the exact join.
_SIEVE_LONGS = 2**20

# A line's distinct word hashes. Deduplicate after hashing, since a set of longs is faster to build than a set of strings.
_HASHES = "array_except(transform(split(coalesce(line, ''), ' '), word -> xxhash64(word)), array(xxhash64('')))"


def remove_similar_lines(
    documents: DataFrame,
    similarity: float = SIMILARITY,
    ignore_case: bool = False,
    keep_empty: bool = True,
) -> DataFrame:
    """Return ``documents`` without the lines that are similar to an earlier line of the input.

    Lines are split on line feeds, and words on ASCII whitespace. Two lines are similar if their word sets
    have a Jaccard similarity of at least ``similarity``. A line is earlier if it is in a document with a
    smaller id, or higher up in the same document, even if that line is itself removed.

    Blank lines are preserved, and null text stays null. Rows left without any words are dropped unless
    ``keep_empty`` is set. Null and duplicate ids are handled as in :class:`~frostline.llm.corpus.Corpus`: a
    row that appears twice is not treated as a duplicate of itself.
    """
    filtered = _filter_similar_lines(
        documents, "*", similarity, ignore_case, "left" if keep_empty else "inner"
    )
    return replace_text(filtered, F.col("kept_text"))


def similar_line_report(
    documents: DataFrame, similarity: float = SIMILARITY, ignore_case: bool = False
) -> DataFrame:
    """Return ``doc_id, n_lines, n_removed, text`` for every row, deduplicated as in :func:`remove_similar_lines`."""
    return _filter_similar_lines(
        documents, "doc_id, text", similarity, ignore_case, "left"
    ).selectExpr(
        "row.doc_id", "n_lines", "n_lines - n_kept AS n_removed", "kept_text AS text"
    )


def _filter_similar_lines(
    documents: DataFrame, columns: str, similarity: float, ignore_case: bool, how: str
) -> DataFrame:
    corpus = Corpus(documents)
    threshold = JaccardThreshold(similarity)
    texts = (
        corpus.texts.withColumn("text", F.lower("text"))
        if ignore_case
        else corpus.texts
    )
    with storage.ScratchSpace(documents.sparkSession, "lines") as scratch:
        lines = skew.with_surrogate_key(_get_distinct_lines(texts), scratch.store)
        with defaults(documents.sparkSession, _COUNTING):
            sketch = scratch.store(_build_frequency_sketch(lines))
        candidates = scratch.store(_find_candidate_postings(lines, sketch, threshold))
        kept_lines = _collect_kept_line_numbers(
            lines, _find_duplicate_lines(candidates, lines, threshold, scratch)
        )
        kept_lines = storage.materialize(kept_lines, "kept-lines")
    blank_line_numbers = (
        f"filter(sequence(0, size(lines) - 1), i -> {_is_blank('lines[i]')})"
    )
    return (
        corpus.rows_with(kept_lines, columns, how)
        .selectExpr("row", "kept", r"split(coalesce(row.text, ''), '\n') AS lines")
        .selectExpr(
            "row",
            "lines",
            f"sort_array(concat(coalesce(kept, array()), {blank_line_numbers})) AS kept",
        )
        .selectExpr(
            "row",
            "bigint(IF(row.text IS NULL, 0, size(lines))) AS n_lines",
            "bigint(IF(row.text IS NULL, 0, size(kept))) AS n_kept",
            r"IF(row.text IS NULL, NULL, array_join(transform(kept, i -> lines[i]), '\n')) AS kept_text",
        )
    )


def _get_distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct non-blank ``line`` with its first location (``place``) and occurrence count (``copies``).

    Whitespace characters are replaced with spaces.
    """
    lines = texts.selectExpr(
        *DOC_KEY, r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    # Group by the hash first so that the sort resolves most comparisons without comparing strings.
    distinct_lines = lines.groupBy(F.xxhash64("line"), "line").agg(
        *exprs("min(struct(id, twin, line_no)) AS place", "count(*) AS copies")
    )
    has_control_whitespace = " OR ".join(
        f"contains(line, chr({code}))" for code in (9, 11, 12, 13)
    )
    normalized_line = (
        rf"IF({has_control_whitespace}, regexp_replace(line, '\\s', ' '), line) AS line"
    )
    return distinct_lines.filter(f"NOT {_is_blank('line')}").selectExpr(
        "place", "copies", normalized_line
    )


def _collect_kept_line_numbers(
    distinct_lines: DataFrame, removed: DataFrame
) -> DataFrame:
    """Collect the line numbers in ``distinct_lines`` but not ``removed`` as ``kept``, for each document that has any."""
    locations = distinct_lines.selectExpr("place.*", "false AS removed").union(
        removed.selectExpr("place.*", "true")
    )
    kept_expr = "array_except(collect_list(line_no), collect_list(IF(removed, line_no, NULL))) AS kept"
    # A task rarely holds two lines of the same document, so map-side aggregation would gain nothing.
    return (
        locations.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(F.expr(kept_expr))
        .filter("size(kept) > 0")
    )


def _is_blank(line: str) -> str:
    return rf"({line} < '!' AND NOT {line} RLIKE '\\S')"


def _high_bits(hash_expr: str, n_bits: int) -> str:
    return f"shiftrightunsigned({hash_expr}, {64 - n_bits})"


def _min_token_for_count(count: float) -> int:
    """Return the smallest token whose cell has a word count of roughly ``count`` or more."""
    return math.ceil(LEVELS_PER_DOUBLING * math.log2(max(count, 2))) << _WORD_BITS


def _build_frequency_sketch(lines: DataFrame) -> DataFrame:
    """Count the words in the materialized ``lines``. Returns one row: per-cell frequency ``levels`` and the ``total``."""
    spark = lines.sparkSession
    lines = lines.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            estimate_size_bytes(lines) // _COUNTED_BYTES,
        )
    )
    words = lines.selectExpr("explode_outer(split(line, ' ')) AS word")
    cell = F.expr(_high_bits("xxhash64(word)", CELL_BITS)).alias("cell")
    cell_counts = words.groupBy(cell).agg(F.count("*").alias("n"))
    dense_counts = (
        spark.range(1 << CELL_BITS).toDF("cell").join(cell_counts, "cell", "left")
    )
    entries = f"sort_array(collect_list(cell * 256 + int({LEVELS_PER_DOUBLING} * log2(coalesce(n, 1)))))"
    levels = (
        f"transform({entries}, entry -> tinyint(least(entry % 256, 127))) AS levels"
    )
    return dense_counts.selectExpr(levels, "coalesce(sum(n), 0) AS total")


def _count_below(tokens: str, limit: int) -> str:
    return f"int(array_position(sort_array(concat({tokens}, array({limit}))), {limit})) - 1"


def _build_postings(
    lines: DataFrame, sketch: DataFrame, total: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return a posting for each ``signature`` a line may share, with its rarest ``token``, ``position`` and line columns.

    Spark evaluates lambdas without codegen, here once per word of the corpus, so they are kept minimal. The
    expressions that build their input arrays are also interpreted, unless computed in a separate projection.
    """
    # ``table`` is referenced once, so the optimizer inlines the subquery instead of copying it into every row. All
    # expressions must be non-nullable, or a join would push down null checks that recompute them.
    level = f"coalesce(table[{_high_bits('hashed', CELL_BITS)}], 0Y)"
    token = (
        f"shiftleft({level}, {_WORD_BITS}) | int({_high_bits('hashed', _WORD_BITS)})"
    )
    sorted_tokens = (
        f"sort_array(transform(coalesce(hashes, array()), hashed -> {token})) AS tokens"
    )
    n_prefix = threshold.prefix_length("size(tokens)")
    count_exprs = [
        f"{n_prefix} AS n_prefix",
        f"{_count_below(f'slice(tokens, 1, {n_prefix})', _min_token_for_count(PAIRED_COUNT))} AS n_single",
        f"{_count_below('tokens', _min_token_for_count(total * _RARE_SHARE))} AS n_rare",
    ]
    frequency_split = select_with_pushdown_barrier(
        "slice(tokens, 1, n_rare) AS rare", "slice(tokens, n_rare + 1, size) AS common"
    )
    bitmap_template = "coalesce(aggregate({}, 0L, (bits, token) -> bits ^ shiftleft(1L, token)), 0) AS {}"
    signatures = [
        # A line short enough to match on one shared word also emits a single-token signature for every word.
        "slice(tokens, 1, IF(n_prefix = size, size, n_single)) AS singles",
        f"IF(n_single = n_prefix, array(), {_pair_signatures(threshold)}) AS pairs",
    ]
    line_columns = ["serial", "size", *_BITMAP]
    return (
        lines.selectExpr("serial", f"{_HASHES} AS hashes")
        .selectExpr("serial", select_with_pushdown_barrier("hashes"))
        .withColumn("table", sketch.select("levels").scalar())
        .selectExpr("serial", sorted_tokens)
        .selectExpr("*", "size(tokens) AS size", *count_exprs)
        .selectExpr("*", frequency_split)
        .selectExpr(
            "serial",
            "size",
            *map(bitmap_template.format, ["rare", "common"], _BITMAP),
            *signatures,
        )
        .selectExpr(
            "*", "posexplode_outer(concat(singles, pairs.token)) AS (nth, token)"
        )
        .filter(f"token >= {1 << _WORD_BITS}")
        .selectExpr(
            *line_columns, "nth", "token", "get(pairs, nth - size(singles)) AS pair"
        )
        .selectExpr(
            *line_columns,
            "token",
            "coalesce(pair.position, nth) AS position",
            f"coalesce(pair.signature, token) & {2**_SIGNATURE_BITS - 1} AS signature",
        )
    )


def _pair_signatures(threshold: JaccardThreshold) -> str:
    """Return SQL for the token-pair signatures of the prefix tokens after the first ``n_single`` rare ones.

    Tokens are partitioned into m classes and the prefix is extended by m, so similar lines that share no rare
    token must share two tokens of one class. At most m shared tokens precede the second of those, so a positional
    filter still applies. m is a power of two near the prefix length, and a line also uses the m of any
    shorter line it may match. See Wang et al. (2016), "Local Similarity Search for Unstructured Text".
    """

    def log2_class_count(size: str) -> str:
        n_prefix = threshold.prefix_length(size)
        return f"int(log2(greatest(least({n_prefix}, {size} - {n_prefix}), 1)))"

    def flat_map(array_expr: str, lambda_params: str, body: str) -> str:
        return f"flatten(transform({array_expr}, {lambda_params} -> {body}))"

    entry = "struct(token % m AS class, n_single + greatest(i - m, 0) AS position, token AS token)"
    entries_by_class = f"sort_array(transform(slice(tokens, n_single + 1, n_prefix - n_single + m), (token, i) -> {entry}))"
    class_boundaries = "filter(sequence(0, size(entries)), i -> NOT get(entries, i).class <=> get(entries, i - 1).class)"
    class_entries = (
        "slice(entries, start + 1, coalesce(get(borders, nth + 1), start) - start)"
    )
    pair = "struct(other.position AS position, one.token AS token, xxhash64(m, one.token, other.token) AS signature)"
    class_pairs = flat_map(
        class_entries,
        "(other, i)",
        f"transform(slice(entries, start + 1, i), one -> {pair})",
    )
    prefix_pairs = flat_map(
        f"array({class_boundaries})",
        "borders",
        flat_map("borders", "(start, nth)", class_pairs),
    )
    class_counts = f"transform(sequence({log2_class_count('(size - n_prefix + 1)')}, {log2_class_count('size')}), n -> shiftleft(1, n))"
    return flat_map(
        class_counts,
        "m",
        flat_map(f"array({entries_by_class})", "entries", prefix_pairs),
    )


def _bitmap_filter(threshold: JaccardThreshold) -> str:
    hamming_distance = " + ".join(
        f"bit_count(a.{column} ^ b.{column})" for column in _BITMAP
    )
    return threshold.allows_differing(f"({hamming_distance})", "a.size", "b.size")


def _find_candidate_postings(
    lines: DataFrame, sketch: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the postings for which another line with the same signature passes all filters.

    A semi-join stops at the first match, so no pairs are materialized, and both sides reuse one shuffle.
    Postings whose tokens are frequent enough to skew a partition are salted and always treated as candidates.
    """
    total = sketch.select("total").first()[0]
    min_hot_token = _min_token_for_count(
        max(total / (8 * get_shuffle_partitions(lines)), 4 * skew.ROWS_PER_SALT)
    )
    # Pack the signature and salt into one long, because Spark sorts fastest on a single key. Salted keys are negative.
    salt = f"shiftleft(xxhash64(serial), {_SIGNATURE_BITS}) | shiftleft(1L, 63)"
    join_key = f"IF(token < {min_hot_token}, signature, signature | {salt}) AS key"
    postings = _build_postings(lines, sketch, total, threshold).selectExpr(
        "* EXCEPT (token, signature)", join_key
    )
    matches_other_line = f"a.serial != b.serial AND {threshold.may_match('a', 'b')}"
    # This bound is implied by the length and bitmap filters, but rejects most pairs without their overflow checks.
    prefilter = f"bit_count(a.rare_bits ^ b.rare_bits) < a.size * {threshold.below / threshold.above - 1}D + 0.5D"
    condition = F.expr(
        f"a.key = b.key AND {prefilter} AND {_bitmap_filter(threshold)} AND (a.key < 0 OR {matches_other_line})"
    )
    candidates = postings.alias("a").join(postings.alias("b"), condition, "left_semi")
    return candidates.selectExpr(
        "* EXCEPT (key)", f"key & {2**_SIGNATURE_BITS - 1} AS signature"
    )


def _bloom_filter_lines(lines: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Filter ``lines`` to the materialized ``line_ids`` with a Bloom filter. Avoids a shuffle, but has false positives."""
    n_longs = min(line_ids.count() // 4 + 1, _SIEVE_LONGS)
    slot = F.expr(f"int(pmod(xxhash64(serial), {n_longs}))")
    bit_mask = F.expr("shiftleft(1L, hash(serial))")
    empty_slots = lines.sparkSession.range(n_longs).selectExpr(
        "int(id) AS slot", "0L AS bits"
    )
    slot_bits = (
        empty_slots.union(line_ids.select(slot, bit_mask))
        .groupBy("slot")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bloom_filter = slot_bits.selectExpr(
        "sort_array(collect_list(struct(slot, bits))).bits"
    )
    return lines.filter(F.get(bloom_filter.scalar(), slot).bitwiseAND(bit_mask) != 0)


def _find_duplicate_lines(
    candidates: DataFrame,
    lines: DataFrame,
    threshold: JaccardThreshold,
    scratch: storage.ScratchSpace,
) -> DataFrame:
    """Return the location (``place``) of each line that is similar to an earlier one."""
    candidate_ids = scratch.store(candidates.select("serial").distinct())
    lines = _bloom_filter_lines(lines, candidate_ids).join(candidate_ids, "serial")
    lines = scratch.store(lines.selectExpr("* EXCEPT (line)", f"{_HASHES} AS hashes"))
    candidates = scratch.store(candidates.join(lines.drop("hashes"), "serial"))
    word_sets = lines.select("serial", "hashes")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        is_similar = threshold.reached(
            "size(array_intersect(a_hashes, b_hashes))",
            "size(a_hashes)",
            "size(b_hashes)",
        )
        return (
            skew.join_pair_attributes(pairs, word_sets)
            .filter(is_similar)
            .selectExpr("a AS serial")
            .distinct()
        )

    def get_distinct_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.selectExpr("a.serial AS a", "b.serial AS b").distinct()

    pair_filter = f"{_bitmap_filter(threshold)} AND {threshold.may_match('a', 'b')} AND b.place < a.place"
    postings = candidates.selectExpr("signature", "struct(*) AS a")
    # A signature's representatives are its earliest line and the most likely original of a duplicate cluster.
    representatives_expr = "array_distinct(array(min_by(a, a.place), min_by(a, struct(-a.copies, a.position, a.place)))) AS leaders"
    representatives = scratch.store(
        postings.groupBy("signature").agg(
            *exprs(representatives_expr, "count(*) AS load")
        )
    )
    representative_pairs = skew.skew_join(
        postings, representatives, ["signature"], "a.serial"
    ).selectExpr("a", "explode(leaders) AS b")
    checked_pairs = scratch.store(
        get_distinct_pairs(representative_pairs.filter(pair_filter))
    )
    confirmed_ids = scratch.store(verify_pairs(checked_pairs))

    # Skip pairs that also share their previous signature, since that signature has already paired them.
    previous_signature = "lag(signature) OVER (PARTITION BY serial ORDER BY position, signature) AS previous"
    new_pair_filter = f"{pair_filter} AND (a.previous = b.previous) IS NOT TRUE"
    postings = candidates.join(
        confirmed_ids.withColumn("settled", F.lit(True)), "serial", "left"
    ).selectExpr("*", previous_signature)
    remaining_pairs = get_distinct_pairs(
        skew.tiled_self_join(
            scratch.store(postings), "signature", "settled IS NULL", new_pair_filter
        )
    )
    duplicate_ids = confirmed_ids.unionByName(
        verify_pairs(
            scratch.store(remaining_pairs.join(checked_pairs, ["a", "b"], "left_anti"))
        )
    )
    return lines.join(duplicate_ids, "serial").select("place")
