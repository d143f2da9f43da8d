"""Corpus-wide fuzzy line deduplication with MinHash LSH. No Python runs on executors.

1. Compute a MinHash signature over the character shingles of each distinct line and split it into bands.
2. Treat lines that share an LSH bucket as candidates. Compare each with the bucket's most central line (the
   pivot) by exact Jaccard similarity of their shingle sets, and cluster the matches with union-find. A group
   of near-duplicates therefore costs about one comparison per line.
3. Compare candidates that are still in different components, unless their shingle bitmaps rule out a match.
   This ensures that no connection within a bucket is missed.
4. Keep the first line of each connected component, ordered by ``doc_id`` and then by line number.

Lines are identified by 64-bit hashes, as are shingles in exact comparisons. Signatures are computed
map-side, and those of identical lines are combined before the shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    crc32,
    encode,
    explode,
    expr,
    get,
    greatest,
    isnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cindergrid.execution import get_num_partitions, with_columns_no_pushdown
from cindergrid.llm.rows import (
    with_lookup_column,
    document_key,
    unused_column_name,
    stored_lookup,
    text_or_empty,
)
from cindergrid.llm.union_find import union_find
from cindergrid.operators.joins import Lookup, skewed_join
from cindergrid.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Each exploded row holds several shingles, because aggregating a row costs far more than hashing a shingle.
HASH_COLUMNS = tuple(f"hash_{n}" for n in range(16))

# Maximum signature length. Each MinHash value is a column in a single aggregation.
MAX_MINHASHES_PER_PASS = 64

# Expected number of shingle hashes below a line's ceiling. The probability of having none is exp(-value).
EXPECTED_HASHES_UNDER_CEILING = 9

# The largest signed 32-bit integer, which can never mask the true minimum.
NO_CEILING = 2**31 - 1

# Sample one in this many lines to detect hot buckets. This affects work distribution only, not results.
PROBE_STEP = 1024

# Number of 64-bit words in a line's bitmap. Enough to prune pairs of lines of up to a few thousand characters.
BITMAP_WORDS = 32
BITMAP_COLUMNS = tuple(f"word_{n}" for n in range(BITMAP_WORDS))

# How many line numbers use as much memory as the rest of a document's row.
NUMBERS_PER_ROW = 16

# Floating-point tolerance for the upper bound on differing shingles.
FLOAT_TOLERANCE = 1e-9

# Hashes rarely repeat, so Parquet would build a dictionary only to discard it.
NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
_materialize_plain = partial(materialize, options=NO_DICTIONARY_OPTIONS)
_materialize_plain_lookup = partial(stored_lookup, options=NO_DICTIONARY_OPTIONS)

ANSI_CONF_KEY = "spark.sql.ansi.enabled"
_ansi_lock = Lock()


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for near-duplicate detection. A line shorter than ``shingle_chars`` is a single shingle.

    A pair with similarity s becomes a candidate with a probability of about 1 - (1 - s^rows)^bands. With the
    defaults, that is 99.8% at the threshold and 99.999% at 0.9, regardless of line length.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 12
    rows: int = 4

    def __post_init__(self):
        is_positive = min(self.threshold, self.shingle_chars, self.bands, self.rows) > 0
        if not (
            is_positive
            and self.threshold <= 1
            and self.bands * self.rows <= MAX_MINHASHES_PER_PASS
        ):
            raise ValueError(f"impossible settings: {self}")


def _has_content(line: Column) -> Column:
    # All whitespace sorts before "!", so the comparison usually short-circuits the regex.
    return (line >= "!") | line.rlike(r"\S")


def _lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` with its ``line_id`` and ``place`` (document key and line number)."""
    keyed_docs = docs.select(document_key().alias("document"), "text")
    # Splitting decodes the text, so the lines are valid UTF-8 without another pass over it.
    exploded = keyed_docs.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    location = struct("document", "line_no").alias("place")
    return exploded.filter(_has_content(col("line"))).select(
        xxhash64("line").alias("line_id"), "line", location
    )


def _to_utf32(line_col: str) -> Column:
    """Encode a line as fixed-width UTF-32, so shingles can be sliced by offset without scanning from the start."""
    return coalesce(encode(line_col, "UTF-32"), lit(b""))


def _last_shingle_start(utf32: Column, n_chars: int) -> Column:
    return greatest(length(utf32) - (4 * n_chars - 1), lit(1))


def _shingle_hashes(
    line_col: str, n_chars: int, hash_fn: Callable[[Column], Column] = xxhash64
) -> Column:
    """Return an array of a line's shingle hashes, including duplicates."""

    def hash_shingles(utf32: Column) -> Column:
        starts = sequence(lit(1), _last_shingle_start(utf32, n_chars), lit(4))
        return transform(
            starts, lambda start: hash_fn(substring(utf32, start, 4 * n_chars))
        )

    # Wrap the line in a single-element array so it is evaluated once rather than once per shingle.
    return transform(array(_to_utf32(line_col)), hash_shingles)[0]


def _explode_distinct_shingles(lines: DataFrame, shingles: Column) -> DataFrame:
    """Explode each ``line`` into one row per distinct ``shingle``, with a zero-based ``row_no``."""
    hashed = with_columns_no_pushdown(lines, {"shingles": shingles})
    distinct_shingles = posexplode(array_distinct("shingles")).alias(
        "row_no", "shingle"
    )
    return hashed.select(*lines.drop("line").columns, distinct_shingles)


def _explode_shingle_batches(lines: DataFrame, n_chars: int) -> DataFrame:
    """Explode each ``line`` into rows of ``row_no``, ``ceiling`` and 32-bit shingle hashes (``HASH_COLUMNS``).

    The final row is padded with the last shingle. A line whose middle repeats an earlier substring gets no
    ceiling, because its length is a poor estimate of its distinct shingle count.
    """
    keys = lines.drop("line").columns
    half = "octet_length(line) >> 1"
    head, middle = (
        f"string(substring(binary(line), {span}))"
        for span in (f"1, {half}", f"({half}) + 1, 32")
    )
    encoded = lines.select(
        *keys,
        _to_utf32("line").alias("wide"),
        expr(f"contains({head}, {middle}) AS repeats"),
    )
    encoded = encoded.withColumn("last", _last_shingle_start(col("wide"), n_chars))
    ceiling_sql = f"int(least({EXPECTED_HASHES_UNDER_CEILING * 2**32}L DIV ((last >> 2) + 1) - {2**31}L, {NO_CEILING}))"
    encoded = encoded.withColumn(
        "ceiling", expr(f"if(repeats, {NO_CEILING}, {ceiling_sql})")
    )
    batches = encoded.selectExpr(
        "*",
        f"posexplode(sequence(1, last, {4 * len(HASH_COLUMNS)})) AS (row_no, start)",
    )
    shingles = (
        f"substring(wide, least(start + {4 * n}, last), {4 * n_chars})"
        for n in range(len(HASH_COLUMNS))
    )
    hashes = (
        f"crc32({shingle}) AS {name}" for shingle, name in zip(shingles, HASH_COLUMNS)
    )
    return batches.selectExpr(*keys, "row_no", "ceiling", *hashes)


@contextmanager
def _unchecked_arithmetic(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable ANSI mode so 32-bit casts and products planned in the block wrap on overflow.

    Expressions keep the mode they were planned in, so the session setting is restored before execution.
    """
    with _ansi_lock:
        previous_mode = spark.conf.get(ANSI_CONF_KEY)
        spark.conf.set(ANSI_CONF_KEY, False)
        try:
            yield
        finally:
            spark.conf.set(ANSI_CONF_KEY, previous_mode)


def _minhash(seed: int, hash_cols: Sequence[str]) -> Column:
    """Return a line's minimum 32-bit hash under the permutation for ``seed``, capped at its ``ceiling``."""
    # Wrapping multiplication by an odd number is a permutation of the 32-bit integers.
    multiplier = int.from_bytes(sha256(bytes([seed])).digest()[:4], "big") >> 1 | 1
    permuted = ", ".join(f"int({name}) * {multiplier}" for name in hash_cols)
    return expr(f"min(least(ceiling, {permuted}))")


def _compute_lsh_buckets(
    lines: DataFrame, config: MinHashConfig, has_ceiling: bool = False
) -> DataFrame:
    """Replace each ``line`` with its LSH ``buckets``, or null if any MinHash value was capped by the ceiling.

    Each value is the minimum over all shingles under a separate permutation, so bands are independent even
    for lines with few shingles. Rows are deduplicated by ``line_id``. If there is a ``source`` column, one
    source is kept and occurrences are counted in ``copies``. Lines and shingles are never shuffled.
    """
    minhash_cols = [f"minimum_{seed}" for seed in range(config.bands * config.rows)]
    source_aggs = (
        count_if(col("row_no") == 0).alias("copies"),
        F.min("source").alias("source"),
    )
    with _unchecked_arithmetic(lines.sparkSession):
        if has_ceiling:
            shingles, hash_cols = (
                _explode_shingle_batches(lines, config.shingle_chars),
                HASH_COLUMNS,
            )
        else:
            shingles = _explode_distinct_shingles(
                lines, _shingle_hashes("line", config.shingle_chars, crc32)
            )
            shingles, hash_cols = shingles.withColumn("ceiling", lit(NO_CEILING)), [
                "shingle"
            ]
        minhash_aggs = (
            _minhash(seed, hash_cols).alias(name)
            for seed, name in enumerate(minhash_cols)
        )
        signatures = shingles.groupBy("line_id", "ceiling").agg(
            *minhash_aggs, *(source_aggs if "source" in lines.columns else ())
        )
    buckets = (
        xxhash64(lit(band), *minhash_cols[band :: config.bands])
        for band in range(config.bands)
    )
    is_complete = (greatest(lit(-(2**31)), *minhash_cols) < col("ceiling")) | (
        col("ceiling") == NO_CEILING
    )
    return signatures.withColumn("buckets", when(is_complete, array(*buckets))).drop(
        "ceiling", *minhash_cols
    )


def _explode_lsh_bands(lines: DataFrame, config: MinHashConfig) -> DataFrame:
    """Materialize the signature of each distinct ``line`` and return one row per ``band``, with its ``bucket``.

    Finding a minimum is much faster when starting from a ceiling that few values fall below. Lines whose
    ceiling was too low are recomputed without one. If there is a ``source`` column, only one source
    document per line is split again for the recomputation.
    """
    signatures = _compute_lsh_buckets(lines, config, has_ceiling=True)
    signatures, metrics = materialize_with_metrics(
        signatures,
        "signed-lines",
        NO_DICTIONARY_OPTIONS,
        n_unknown=count_if(isnull("buckets")),
    )
    if metrics["n_unknown"]:
        incomplete = _materialize_plain(
            signatures.filter("buckets IS NULL").drop("buckets").hint("rebalance"),
            "unsigned-lines",
        )
        for join_key in ("source", "line_id"):
            if join_key in lines.columns:
                lines = Lookup(
                    incomplete.select(join_key), metrics["n_unknown"], [join_key]
                ).join(lines, "left_semi")
        recomputed = _compute_lsh_buckets(lines.drop("source"), config).join(
            incomplete, "line_id"
        )
        signatures = signatures.unionByName(
            _materialize_plain(recomputed, "signed-again")
        )
    return signatures.select("*", posexplode("buckets").alias("band", "bucket")).drop(
        "buckets"
    )


def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return each ``bucket`` with more than one entry.

    Nearly all buckets hold one line, so sorting them in shards is cheaper than grouping by bucket. Hot
    buckets are detected first and excluded, which keeps each shard near ``TASK_ROWS`` entries.
    """
    sample_counts = (
        entries.filter(col("line_id") % PROBE_STEP == 0).groupBy("bucket").count()
    )
    sample_counts, metrics = materialize_with_metrics(
        sample_counts,
        "probed-buckets",
        n_entries=F.sum("count"),
        n_crowded=count_if(col("count") > 1),
    )
    hot_buckets = Lookup(
        sample_counts.filter("count > 1").select("bucket"),
        metrics["n_crowded"],
        ["bucket"],
    )
    n_shards = get_num_partitions(
        entries.sparkSession, (metrics["n_entries"] or 0) * PROBE_STEP
    )
    shards = hot_buckets.join(entries, "left_anti").groupBy(
        pmod("bucket", lit(n_shards))
    )
    shards = shards.agg(sort_array(collect_list("bucket")).alias("buckets"))
    duplicates = F.filter("buckets", lambda bucket, i: bucket == get("buckets", i + 1))
    return (
        shards.select(explode(duplicates).alias("bucket"))
        .union(hot_buckets.table)
        .distinct()
    )


def _get_bucket_members(bands: DataFrame) -> DataFrame:
    """Return the ``bucket`` and ``line_id`` entries of buckets with more than one line."""
    entries = bands.select("bucket", "line_id")
    return _materialize_plain_lookup(
        _find_shared_buckets(entries), "shared-buckets", "bucket"
    ).join(entries, "left_semi")


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the line id pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""
    pairs, n_pairs = materialize_with_count(pairs.distinct(), "line-pairs")
    text_pairs = skewed_join(pairs, n_pairs, texts.toDF("a", "line_a"), ["a"]).join(
        texts.toDF("b", "line_b"), "b"
    )
    shingles = {
        f"of_{side}": _shingle_hashes(f"line_{side}", config.shingle_chars)
        for side in "ab"
    }
    shingled = with_columns_no_pushdown(
        with_columns_no_pushdown(text_pairs, shingles),
        {"n_either": size(array_union("of_a", "of_b"))},
    )
    # Counting duplicate shingles can only overestimate the overlap, so most dissimilar pairs skip the intersection.
    upper_bound = expr("(size(of_a) + size(of_b) - n_either) / n_either")
    jaccard = expr("size(array_intersect(of_a, of_b)) / n_either")
    return shingled.filter(
        (upper_bound >= config.threshold) & (jaccard >= config.threshold)
    ).select("a", "b")


def _build_shingle_bitmaps(lines: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each line's distinct shingle count (``size``) and a bitmap (``BITMAP_COLUMNS``).

    Each distinct shingle toggles one bit of the bitmap.
    """
    shingles = _explode_distinct_shingles(
        lines.repartition("line_id"), _shingle_hashes("line", config.shingle_chars)
    )
    bits = shingles.selectExpr(
        "line_id",
        f"pmod(shingle >> 6, {BITMAP_WORDS}) AS word",
        "1L << int(shingle & 63) AS bit",
    )
    words = bits.groupBy("line_id", "word").agg(
        count("*").alias("size"), bit_xor("bit").alias("bits")
    )
    bitmap = (
        expr(f"bit_or(if(word = {word}, bits, 0)) AS {name}")
        for word, name in enumerate(BITMAP_COLUMNS)
    )
    return words.groupBy("line_id").agg(F.sum("size").alias("size"), *bitmap)


def _find_candidate_pairs(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return pairs that share a bucket, belong to different components and could still be similar.

    At least one line of each pair is outside the bucket's largest component, so only those lines are used as
    probes. The Hamming distance between two bitmaps is a lower bound on the number of differing shingles.
    """
    component_sizes = members.groupBy("bucket", "root").count()
    buckets = component_sizes.groupBy("bucket").agg(
        expr("max_by(root, count) AS largest"), count("*").alias("n_roots")
    )
    candidates = _materialize_plain_lookup(
        buckets.filter("n_roots > 1"), "mixed-buckets", "bucket"
    ).join(members, "inner")
    bitmaps = _build_shingle_bitmaps(
        texts.join(candidates.select("line_id"), "line_id", "left_semi"), config
    )
    candidates = _materialize_plain_lookup(
        bitmaps, "bitmaps", "line_id", weight=lit(BITMAP_WORDS // 4)
    ).join(candidates, "inner")
    probe_cols = (
        f"{name} AS other_{name}"
        for name in ("line_id", "root", "size", *BITMAP_COLUMNS)
    )
    probes = candidates.filter("root != largest").selectExpr("bucket", *probe_cols)
    probes = _materialize_plain_lookup(
        probes, "searching-lines", "bucket", weight=lit(BITMAP_WORDS // 4)
    )

    hamming_sql = " + ".join(
        f"bit_count({word} ^ other_{word})" for word in BITMAP_COLUMNS
    )
    max_distance = expr("size + other_size") * (
        (1 - config.threshold) / (1 + config.threshold) + FLOAT_TOLERANCE
    )
    pairs = probes.join(candidates, "inner").filter(
        "root = largest OR root > other_root"
    )
    with _unchecked_arithmetic(members.sparkSession):
        pairs = pairs.filter(expr("abs(size - other_size)") <= max_distance).filter(
            expr(hamming_sql) <= max_distance
        )
    return pairs.selectExpr(
        "least(line_id, other_line_id) AS a", "greatest(line_id, other_line_id) AS b"
    )


def _build_root_lookup(edges: DataFrame) -> Lookup:
    return _materialize_plain_lookup(
        union_find(edges).toDF("line_id", "root"), "line-roots", "line_id"
    )


def _with_root(lines: DataFrame, roots: Lookup) -> DataFrame:
    return roots.join(lines).withColumn("root", coalesce("root", "line_id"))


def find_line_components(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group duplicate and near-duplicate lines into connected components.

    Returns the ``place``, ``line_id`` and component ``root`` of every occurrence of a line that is repeated
    or shares a bucket. All other non-blank lines are singleton components and are omitted.
    """
    lines = _lines(docs)
    bands = _explode_lsh_bands(
        lines.select(
            "line_id", "line", xxhash64("place.document.doc_id").alias("source")
        ),
        config,
    )
    members = _materialize_plain(_get_bucket_members(bands), "bucket-members")
    # A line's centrality is the total size of the shared buckets it belongs to.
    bucket_sizes = _materialize_plain_lookup(
        members.groupBy("bucket").count(), "bucket-sizes", "bucket"
    )
    candidates = (
        bucket_sizes.join(members, "inner")
        .groupBy("line_id")
        .agg(F.sum("count").alias("centrality"))
    )
    candidates = _materialize_plain_lookup(candidates, "candidate-lines", "line_id")
    exact_duplicates = bands.filter("copies > 1 AND band = 0").selectExpr(
        "line_id", "false AS is_candidate"
    )
    selected_ids = exact_duplicates.union(
        candidates.table.selectExpr("line_id", "true")
    )
    selected_ids = selected_ids.groupBy("line_id").agg(
        F.max("is_candidate").alias("is_candidate")
    )
    occurrences = _materialize_plain_lookup(
        selected_ids, "wanted-lines", "line_id"
    ).join(lines, "inner")
    occurrences = _materialize_plain(
        occurrences.selectExpr(
            "line_id", "place", "if(is_candidate, line, NULL) AS line"
        ),
        "line-places",
    )
    texts = _materialize_plain(
        occurrences.filter("line IS NOT NULL").select("line_id", "line").distinct(),
        "candidate-texts",
    )
    pivots = (
        candidates.join(members)
        .groupBy("bucket")
        .agg(expr("max((centrality, line_id)).line_id AS pivot"))
    )
    members = (
        _materialize_plain_lookup(pivots, "pivots", "bucket")
        .join(members, "inner")
        .filter("line_id != pivot")
    )
    roots = _build_root_lookup(
        _filter_similar_pairs(
            members.selectExpr("pivot AS a", "line_id AS b"), texts, config
        )
    )

    labeled_members = _materialize_plain(
        _with_root(members.select("bucket", "line_id"), roots), "placed-members"
    )
    extra_edges = _materialize_plain(
        _filter_similar_pairs(
            _find_candidate_pairs(labeled_members, texts, config), texts, config
        ),
        "further-links",
    )
    if not extra_edges.isEmpty():
        roots = _build_root_lookup(extra_edges.union(roots.table))
    return _with_root(occurrences.drop("line"), roots)


def remove_duplicate_lines(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate lines in ``text``, keeping the first occurrence in each component.

    Adds ``removed_lines``, the zero-based numbers of the dropped lines. Text is split on line feeds, and
    blank lines are always kept. Every row is returned, even if its text becomes empty; null text stays null.
    Rows with the same id and text count as one document and get the same result. Null ids sort last.
    """
    occurrences = _materialize_plain(
        find_line_components(docs, config).select("root", "place"), "component-places"
    )
    first_occurrences = _materialize_plain_lookup(
        occurrences.groupBy("root").agg(F.min("place").alias("first")),
        "first-places",
        "root",
    )
    duplicates = first_occurrences.join(occurrences, "inner").filter("place != first")
    removed = duplicates.groupBy(col("place.document").alias("key")).agg(
        collect_set("place.line_no").alias("value")
    )
    removed = _materialize_plain_lookup(
        removed, "removed-lines", "key", weight=1 + size("value") / NUMBERS_PER_ROW
    )
    temp_col = unused_column_name(docs)

    def drop_removed_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), col(temp_col)
        )
        return concat_ws("\n", transform(retained_indices, lambda i: lines[i]))

    # Wrap the split in a single-element array so it is evaluated once rather than once per line.
    deduplicated = transform(array(split(text_or_empty(), "\n")), drop_removed_lines)[0]
    text = when(isnull(temp_col), make_valid_utf8("text")).otherwise(deduplicated)
    removed_lines = sort_array(coalesce(temp_col, array()))
    return (
        with_lookup_column(docs, temp_col, document_key(), removed)
        .withColumns({"text": text, "removed_lines": removed_lines})
        .drop(temp_col)
    )
