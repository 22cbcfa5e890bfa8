"""Remove exact and near-duplicate lines using only built-in Spark functions.

Lines are normalised to lower-case alphabetic words, so case, whitespace, punctuation and numbers are
ignored. Two lines match if their word-level edit distance is small enough. Matches are clustered into
connected components, and one occurrence is kept per cluster.

Candidate generation has no false negatives. An edit changes only the word n-grams that overlap it, which
bounds how many of a line's n-grams a matching line can lack. If each line is indexed by its rarest n-grams,
one more than that bound, matching lines share at least one (prefix filtering; Chaudhuri, Ganti and
Kaushik, 2006). Repetitive lines have few distinct n-grams, so repeated words are ranked alongside them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    asc_nulls_first,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    length,
    levenshtein,
    lit,
    lower,
    nvl,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from salescube.llm.corpus import (
    join_document_results,
    document_key,
    let,
    stored,
    temp_column_name,
    with_struct_fields,
    flag_outside_largest_component,
    workspace,
)
from salescube.operators.graphs import connected_components
from salescube.operators.joins import lookup_join, prefilter_by_keys
from salescube.runtime.actions import union_by_name

_GRAM_WORDS = 3
# The n-grams are several times larger than their source text, so they are shuffled one slice at a time.
_GRAM_SLICES = 4
_BITMAP_LONGS = 8
_REPEATS_IN_BITMAP = 3
_HOT_BUCKET_SAMPLE_SIZE = 3
_HOT_BUCKET_CHUNK_SIZE = 512
_HOT_BUCKET_NUM_HASHES = 2
_NUM_NEIGHBOURS = 2
_SEGMENT_WORDS = 512


def remove_duplicate_lines(
    docs: DataFrame, *, min_similarity: float = 0.8, max_bucket: int = 16
) -> DataFrame:
    """Remove duplicate lines from ``text``, keeping the first per cluster, and add ``n_lines`` and ``n_removed``.

    Lines are separated by line feeds. Occurrences are ordered by ``doc_id`` (nulls last), then by line
    number. Two lines match if and only if their edit similarity is at least ``min_similarity``, where
    similarity is ``1 - word edit distance / word count of the longer line``.

    Lines without letters are always kept. Null text stays null and has no lines. Rows with the same id and
    text count as one document, so they keep the same lines. Buckets of about ``max_bucket`` lines or more
    are not expanded into all pairs; this does not affect the result.
    """
    result_col = temp_column_name()
    joined = join_document_results(
        docs, _find_lines_to_remove(docs, min_similarity, max_bucket), result_col
    )
    line_numbers = col(result_col)["numbers"]
    result = struct(
        _text_without_lines(line_numbers).alias("text"),
        coalesce(array_size(split("text", "\n")), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size(line_numbers), lit(0)).cast("long").alias("n_removed"),
    )
    return with_struct_fields(joined, result).drop(result_col)


def drop_duplicate_lines(
    docs: DataFrame, *, min_similarity: float = 0.8, max_bucket: int = 16
) -> DataFrame:
    """Deduplicate like :func:`remove_duplicate_lines`, but add no columns and drop rows left blank by the removal."""
    result_col = temp_column_name()
    joined = join_document_results(
        docs, _find_lines_to_remove(docs, min_similarity, max_bucket), result_col
    )
    deduplicated = joined.withColumn(
        "text", explode(array(_text_without_lines(col(result_col)["numbers"])))
    )
    return deduplicated.filter(
        col(result_col).isNull() | col("text").rlike(r"\S")
    ).drop(result_col)


def _find_lines_to_remove(
    docs: DataFrame, min_similarity: float, max_bucket: int
) -> DataFrame:
    """Return the line ``numbers`` to remove for each affected document ``id``."""
    if not 0 <= min_similarity <= 1:
        raise ValueError("min_similarity must be between 0 and 1")
    max_edit_ratio = 1 - Decimal(f"{min_similarity:.6f}")
    texts = docs.select(document_key().alias("id"), col("text").cast("string"))
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        texts = texts.dropDuplicates(["id"])

    with workspace(docs.sparkSession) as store_result:
        locations, first_locations, lines = _find_candidate_lines(texts, max_edit_ratio)
        pairs, hot_members = _generate_candidate_pairs(
            _materialise_prefix_index(lines, max_edit_ratio), max_edit_ratio, max_bucket
        )
        clusters = _cluster_lines(
            pairs, hot_members, lines.select("line", "spelling"), max_edit_ratio
        ).toDF("line", "group")
        grouped = first_locations.join(clusters, "line", "left").groupBy(
            coalesce("group", "line")
        )
        survivors = grouped.agg(F.min("first").alias("first")).selectExpr(
            "first.id", "first.number AS survivor"
        )
        line_numbers = array_except(
            collect_list("number"), collect_list("survivor")
        ).alias("numbers")
        return store_result(
            union_by_name([locations, survivors])
            .groupBy("id")
            .agg(line_numbers)
            .filter("size(numbers) > 0")
        )


def _find_candidate_lines(
    texts: DataFrame, max_edit_ratio: Decimal
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Find the lines that have exact duplicates or may have near-duplicates.

    Return all their locations, the first location of each, and the words of the near-duplicate candidates.
    Most lines are pruned here because they occur once and have too many unique n-grams to match another.
    """
    with workspace(texts.sparkSession) as store_result:
        occurrences = stored(hash_lines(texts))
        candidates = stored(_prefilter_lines(occurrences, max_edit_ratio))
        locations = store_result(
            lookup_join(occurrences.select("id", "number", "line"), candidates, "line")
        )
        first_locations = store_result(
            locations.groupBy("line", "linkable").agg(
                F.min(struct("id", "number")).alias("first")
            )
        )
        linkable_keys = first_locations.filter("linkable").select("line", "first.*")
        linkable_lines = prefilter_by_keys(occurrences, linkable_keys, "line").join(
            linkable_keys.drop("line").hint("shuffle_hash"), ["id", "number"]
        )
        return (
            locations,
            first_locations,
            store_result(
                linkable_lines.select(
                    "line",
                    "length",
                    "words",
                    _encode_words_as_chars().alias("spelling"),
                )
            ),
        )


def _text_without_lines(line_numbers: Column) -> Column:
    """Return ``text`` with the given lines removed."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(line_numbers.isNull(), col("text")).otherwise(
        let(split("text", "\n"), join_remaining_lines)
    )


def _normalised_words(line: Column) -> Column:
    """Tokenise a line into lower-case alphabetic words."""
    return regexp_extract_all(lower(line), lit(r"\p{IsAlphabetic}+"), 0)


def hash_lines(texts: DataFrame) -> DataFrame:
    """Explode distinct (id, text) rows into (id, number, line, length, words), skipping lines without words.

    ``line`` is a 64-bit fingerprint of the line's words. ``words`` holds each word hashed to one of nearly
    a million supplementary code points.
    """

    def hash_words(words: Column) -> Column:
        code_points = transform(
            words, lambda word: (pmod(xxhash64(word), 0xF0000) + 0x10000).cast("int")
        )
        return array(
            struct(
                xxhash64(words).alias("line"),
                F.size(words).alias("length"),
                code_points.alias("words"),
            )
        )

    lines = texts.select(
        "id", posexplode(split("text", "\n")).alias("number", "content")
    )
    hashed = lines.select(
        "id", "number", inline(let(_normalised_words(col("content")), hash_words))
    )
    return hashed.filter("length > 0")


def _gram_size(max_edit_ratio: Decimal) -> int:
    """Return the largest n-gram size for which matching lines are guaranteed to share an n-gram."""
    return max(size for size in range(1, _GRAM_WORDS + 1) if size * max_edit_ratio <= 1)


def _gram_start_positions(gram_size: int) -> Column:
    """Return the n-gram start offsets for a line padded at both ends.

    Unigrams include one empty n-gram, to cover lines that can match without sharing a word.
    """
    return sequence(lit(min(1 - gram_size, -1)), col("length") - 1)


def _gram_hash(start: Column, gram_size: int) -> Column:
    return xxhash64(
        *(nvl(get("words", start + offset), lit(0)) for offset in range(gram_size))
    )


def _max_missing_grams(max_edit_ratio: Decimal) -> Column:
    """Return the maximum number of a line's n-grams that a matching line can lack.

    A longer matching line allows more edits, but each extra word is an insertion, which breaks one fewer n-gram.
    """
    return floor(col("length") * (_gram_size(max_edit_ratio) * max_edit_ratio))


def _prefilter_lines(occurrences: DataFrame, max_edit_ratio: Decimal) -> DataFrame:
    """Return each distinct ``line`` that has exact duplicates or is ``linkable``.

    A line is linkable if its length and n-grams allow a near-duplicate. Lines pruned by the earlier n-gram
    slices cannot have one, so they are skipped in the last slice.
    """
    gram_size = _gram_size(max_edit_ratio)
    allows_edits = (col("length") + 1) * max_edit_ratio >= 1
    is_linkable = allows_edits & (
        nvl("own", lit(0)) <= _max_missing_grams(max_edit_ratio)
    )

    def count_unique_grams(lines: DataFrame, slice_id: int) -> DataFrame:
        starts = lines.withColumn("start", explode(_gram_start_positions(gram_size)))
        grams = starts.select("line", _gram_hash(col("start"), gram_size).alias("gram"))
        by_gram = grams.filter(pmod("gram", lit(_GRAM_SLICES)) == slice_id).groupBy(
            "gram"
        )
        unique_grams = by_gram.agg(
            F.min("line").alias("line"), F.max("line").alias("last")
        ).filter("line = last")
        return stored(unique_grams.groupBy("line").agg(count("*").alias("own")))

    def aggregate_and_prune(*partial_counts: DataFrame) -> DataFrame:
        aggregations = (
            F.max("length").alias("length"),
            F.sum("copies").alias("copies"),
            F.sum("own").alias("own"),
        )
        lines = union_by_name(partial_counts).groupBy("line").agg(*aggregations)
        return lines.withColumn("linkable", is_linkable).filter(
            "linkable OR copies > 1"
        )

    *initial_slices, last_slice = range(_GRAM_SLICES)
    copy_counts = occurrences.select("line", "length", lit(1).alias("copies"))
    candidates = stored(
        aggregate_and_prune(
            copy_counts,
            *(count_unique_grams(occurrences, slice_id) for slice_id in initial_slices),
        )
    )
    linkable_occurrences = prefilter_by_keys(
        occurrences, candidates.filter("linkable"), "line"
    )
    return aggregate_and_prune(
        candidates, count_unique_grams(linkable_occurrences, last_slice)
    ).select("line", "linkable")


def _materialise_prefix_index(lines: DataFrame, max_edit_ratio: Decimal) -> DataFrame:
    """Materialise the result of :func:`_build_prefix_index` and release its intermediate token tables."""
    with workspace(lines.sparkSession) as store_result:
        return store_result(_build_prefix_index(lines, max_edit_ratio))


def _build_prefix_index(lines: DataFrame, max_edit_ratio: Decimal) -> DataFrame:
    """Index lines by their rarest tokens as (group, id, length, bitmap), so that matching lines share a ``group``.

    A token is an n-gram or a word repeated within the line. Each line's prefix takes its tokens in one global
    order until a line with none of them would lack too many n-grams or words to match. For two matching lines,
    the prefix that ends first therefore contains a shared token, which is also in the other prefix.
    """
    gram_size = _gram_size(max_edit_ratio)
    distinct_grams = array_distinct(
        transform(
            _gram_start_positions(gram_size), lambda start: _gram_hash(start, gram_size)
        )
    )
    tokens = stored(
        union_by_name(
            [
                lines.select("line", explode(distinct_grams).alias("group")),
                _find_repeated_words(lines),
            ]
        )
    )
    tokens_with_counts = lookup_join(
        tokens,
        stored(tokens.groupBy("group").count().filter("count > 1")),
        "group",
        "left",
    )

    frequency_window = Window.partitionBy("line").orderBy(
        asc_nulls_first("count"), "group"
    )
    cumulative_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weights = {
        "rarer_grams": col("repeats").isNull().cast("int"),
        "rarer_words": nvl("repeats", lit(0)),
    }
    ranked = tokens_with_counts.withColumns(
        {
            name: F.sum(weight).over(cumulative_window) - weight
            for name, weight in weights.items()
        }
    )
    shared_tokens = ranked.filter("count > 1").join(_build_bitmaps(lines), "line")
    prefix_tokens = shared_tokens.filter(
        col("rarer_grams") <= _max_missing_grams(max_edit_ratio)
    )
    prefix_tokens = prefix_tokens.filter(
        col("rarer_words") <= floor(col("length") * max_edit_ratio)
    )
    return prefix_tokens.selectExpr("group", "line AS id", "length", "bitmap")


def _explode_sorted_words(lines: DataFrame) -> DataFrame:
    """Sort each line's ``words`` and explode them into one row per ``word``, with its index in ``at``."""
    with_sorted_words = lines.select(
        "line", "length", sort_array("words").alias("words")
    )
    return with_sorted_words.select("*", posexplode("words").alias("at", "word"))


def _has_prior_occurrences(min_count: int) -> Column:
    """Check whether ``word`` occurs at least ``min_count`` times earlier in the sorted ``words``."""
    return col("word").eqNullSafe(get("words", col("at") - min_count))


def _find_repeated_words(lines: DataFrame) -> DataFrame:
    """Return (line, group, repeats) for each word repeated within a line.

    ``repeats`` counts the occurrences after the first, which any line that does not repeat the word must lack.
    """
    repeats = _explode_sorted_words(lines).filter(_has_prior_occurrences(1))
    # Salt the hash so that the token does not collide with the unigram of the same word.
    return repeats.groupBy("line", xxhash64("word", lit(-1)).alias("group")).agg(
        count("*").alias("repeats")
    )


def _build_bitmaps(lines: DataFrame) -> DataFrame:
    """Return (line, length, bitmap), hashing each word and its first few repeats to bits in an array of longs."""
    repeat_flags = (
        _has_prior_occurrences(index + 1) for index in range(_REPEATS_IN_BITMAP)
    )
    bits = _explode_sorted_words(lines).withColumn(
        "bit", pmod(F.hash("word", *repeat_flags), lit(64 * _BITMAP_LONGS))
    )
    bitmap_longs = (
        expr(f"bit_or(if(shiftright(bit, 6) = {n}, shiftleft(1L, bit & 63), 0L))")
        for n in range(_BITMAP_LONGS)
    )
    return bits.groupBy("line").agg(
        F.max("length").alias("length"), array(*bitmap_longs).alias("bitmap")
    )


def _generate_candidate_pairs(
    prefix_index: DataFrame, max_edit_ratio: Decimal, max_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate (id, other) pairs and the members of hot buckets, whose pairs are not fully enumerated."""
    # Estimate bucket sizes from a sample to detect hot buckets and choose how many chunks to split them into.
    sample_step = max(1, max_bucket // _HOT_BUCKET_SAMPLE_SIZE)
    bucket_sizes = (
        prefix_index.filter(pmod("id", lit(sample_step)) == 0)
        .groupBy("group")
        .agg((count("*") * sample_step).alias("size"))
    )
    hot_buckets = bucket_sizes.filter(col("size") >= max_bucket).withColumn(
        "pieces", ceil(col("size") / _HOT_BUCKET_CHUNK_SIZE)
    )
    members = lookup_join(
        prefix_index, stored(hot_buckets.drop("size")), "group", "left"
    )
    is_candidate = _passes_bitmap_filter(max_edit_ratio)

    small_bucket_members = members.filter("pieces IS NULL").drop("pieces")
    other_members = small_bucket_members.selectExpr(
        "group", "id AS other", "length AS other_length", "bitmap AS other_bitmap"
    )
    pairs = small_bucket_members.join(other_members.hint("shuffle_hash"), "group")
    pairs = pairs.filter(is_candidate & (col("id") < col("other"))).select(
        "id", "other"
    )

    # In a hot bucket, matches between sorted neighbours are enough to connect nearly all lines.
    hot_members = stored(
        members.filter("pieces > 0").withColumn(
            "piece", pmod(xxhash64("group", "id"), "pieces")
        )
    )
    return (
        stored(
            _deduplicate_pairs(
                pairs.union(
                    _pair_sorted_neighbours(hot_members)
                    .filter(is_candidate)
                    .select("id", "other")
                )
            )
        ),
        hot_members,
    )


def _cluster_lines(
    pairs: DataFrame,
    hot_members: DataFrame,
    encoded_lines: DataFrame,
    max_edit_ratio: Decimal,
) -> DataFrame:
    """Return the connected components of the matches between distinct lines, as (node, component)."""
    components = connected_components(
        _verify_pairs(pairs, encoded_lines, max_edit_ratio)
    )
    if hot_members.isEmpty():
        return components

    pairs = stored(
        _deduplicate_pairs(
            _find_cross_component_pairs(hot_members, components, max_edit_ratio)
        )
    )
    new_edges = stored(_verify_pairs(pairs, encoded_lines, max_edit_ratio))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _find_cross_component_pairs(
    hot_members: DataFrame, components: DataFrame, max_edit_ratio: Decimal
) -> DataFrame:
    """Return candidate pairs of lines that share a hot bucket but are still in different components."""
    # Replicate lines outside a bucket's largest component to all of its chunks, so that no match is missed.
    hot_members = stored(
        flag_outside_largest_component(_merge_hot_buckets(hot_members), components)
    )
    replicated = hot_members.filter("outside").selectExpr(
        "group",
        "explode(sequence(0, pieces - 1)) AS piece",
        "id AS other",
        "length AS other_length",
        "bitmap AS other_bitmap",
        "component AS other_component",
    )
    pairs = hot_members.join(replicated, ["group", "piece"]).filter(
        "component != other_component"
    )
    return pairs.filter("NOT outside OR id < other").filter(
        _passes_bitmap_filter(max_edit_ratio)
    )


def _merge_hot_buckets(hot_members: DataFrame) -> DataFrame:
    """Merge buckets with nearly identical members to avoid comparing the same pairs in each of them.

    Lines with a common passage share a bucket for each of its n-grams. Buckets are merged by a MinHash of
    their members. Merging never separates lines that shared a bucket, so no pair is lost.
    """
    minhashes = (
        F.min(xxhash64("id", lit(seed))) for seed in range(_HOT_BUCKET_NUM_HASHES)
    )
    bucket_mapping = stored(
        hot_members.groupBy("group").agg(xxhash64(*minhashes).alias("merged"))
    )
    memberships = stored(
        lookup_join(hot_members.select("group", "id"), bucket_mapping, "group")
        .selectExpr("merged AS group", "id")
        .distinct()
    )
    chunk_counts = memberships.groupBy("group").agg(
        ceil(count("*") / _HOT_BUCKET_CHUNK_SIZE).alias("pieces")
    )
    members = lookup_join(memberships, chunk_counts, "group").join(
        hot_members.select("id", "length", "bitmap").distinct(), "id"
    )
    return stored(members.withColumn("piece", pmod(xxhash64("group", "id"), "pieces")))


def _passes_bitmap_filter(max_edit_ratio: Decimal) -> Column:
    """Check whether two lines can match, using a lower bound on their edit distance.

    Each bit set in only one bitmap represents a word that must be substituted or deleted in that line.
    The shorter line also needs insertions to make up the length difference.
    """
    max_length = greatest("length", "other_length")

    def compute_lower_bound(
        length_col: str, bitmap_col: str, other_bitmap_col: str
    ) -> Column:
        exclusive_bit_counts = (
            expr(f"bit_count({bitmap_col}[{index}] & ~{other_bitmap_col}[{index}])")
            for index in range(_BITMAP_LONGS)
        )
        return max_length - col(length_col) + sum(exclusive_bit_counts)

    bounds = compute_lower_bound(
        "length", "bitmap", "other_bitmap"
    ), compute_lower_bound("other_length", "other_bitmap", "bitmap")
    numerator, denominator = max_edit_ratio.as_integer_ratio()
    return (
        greatest(*bounds).cast("long") * denominator
        <= max_length.cast("long") * numerator
    )


def _pair_sorted_neighbours(hot_members: DataFrame) -> DataFrame:
    """Pair each line with its immediate predecessors in its chunk. Buckets sort by different parts of the bitmap."""
    chunk_window = Window.partitionBy("group", "piece").orderBy(
        expr(f"bitmap[int(pmod(group, {_BITMAP_LONGS}))]"), "id"
    )
    line = expr("struct(id AS other, length AS other_length, bitmap AS other_bitmap)")
    neighbours = array(
        *(lag(line, offset + 1).over(chunk_window) for offset in range(_NUM_NEIGHBOURS))
    )
    return hot_members.withColumn("before", neighbours).select(
        "id", "length", "bitmap", inline("before")
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        least("id", "other").alias("id"), greatest("id", "other").alias("other")
    ).distinct()


def _encode_words_as_chars() -> Column:
    """Encode a line as one character per word, so that ``levenshtein`` computes word-level edit distance."""
    hex_digits = concat(
        lit("000"), array_join(transform("words", lambda word: F.hex(word)), "000")
    )
    return decode(unhex(hex_digits), "UTF-32")


def _verify_pairs(
    pairs: DataFrame, encoded_lines: DataFrame, max_edit_ratio: Decimal
) -> DataFrame:
    encoded_pairs = lookup_join(pairs, encoded_lines.toDF("id", "one"), "id")
    encoded_pairs = lookup_join(
        encoded_pairs,
        encoded_lines.toDF("other", "two"),
        "other",
        like=pairs,
        spread_by=["id"],
    )
    max_length = greatest(length("one"), length("two"))
    max_edits = floor(max_length * max_edit_ratio).cast("int")
    passes_exact_check = call_function("levenshtein", "one", "two", max_edits) >= 0
    # Exact edit distance takes quadratic time, so try to accept long lines on a cheaper upper bound first.
    passes_upper_bound = when(
        max_length > _SEGMENT_WORDS,
        _segmented_edit_distance(col("one"), col("two")) <= max_edits,
    )
    return encoded_pairs.filter(
        when(passes_upper_bound, True).otherwise(passes_exact_check)
    ).select("id", "other")


def _segmented_edit_distance(left_line: Column, right_line: Column) -> Column:
    def compute_distance(left: Column, right: Column) -> Column:
        return when(left == right, 0).otherwise(
            levenshtein(nvl(left, lit("")), nvl(right, lit("")))
        )

    segments = (
        regexp_extract_all(line, lit(f".{{1,{_SEGMENT_WORDS}}}"), 0)
        for line in (left_line, right_line)
    )
    return aggregate(
        zip_with(*segments, compute_distance),
        lit(0),
        lambda acc, distance: acc + distance,
    )
