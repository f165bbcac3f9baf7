"""Drop lines whose template recurs across documents, using only DataFrame functions.

Templates are mined with a fixed-depth parse tree, as in log parsing (He et al. 2017), adapted to be independent of
line order:

1. Tokens containing a digit, ``@`` or ``/`` are masked as variable fields up front; in scripts without spaces, only
   the field itself is masked. The masked line is called its *shape*.
2. A line is assigned to a leaf by its token count and leading tokens. Its remaining tokens are split into a few
   equal parts, each of which assigns it to a *branch* of that leaf. Lines that differ in fewer tokens than there
   are parts are guaranteed to share a branch, while unrelated prose with the same prefix goes to other branches.
3. A branch's template keeps the token at each position where a majority of its lines agree. The other positions
   are variable fields.
4. A line gets the template of its largest branch that meets the similarity threshold, falling back to its shape.

A shape or template applies only if its fixed text covers a minimum fraction of the line, so a common label never
causes long, unique content on the same line to be dropped.

Long lines do not match exactly by chance, so they count as recurring once they appear in two documents.

The corpus is tokenised once. Template mining shuffles only hashes, plus one example line for each shape that has
similar shapes, selected from the scan with a Bloom filter. All counts use partial aggregation, so even a line that
appears in a third of all documents does not cause skew.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cellwear.llm.frames import document_key, temp_column_name
from cellwear.llm.sieve import left_join_sparse, bloom_filter
from cellwear.runtime import broadcast_if_small, checkpoint

_FIELD_MARKER_CHARS = "0-9@/"
# Scripts without spaces between words: Thai to Myanmar, Khmer, the CJK blocks, and full-width forms.
_UNSPACED_SCRIPT_RANGES = r"\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}\x{FF00}-\x{FFEF}\x{20000}-\x{323AF}"
_LINE_KEYS = ["id", "digest", "line_no"]


@dataclass(frozen=True)
class LineDedupSettings:
    """Thresholds and retention rules for line deduplication.

    A template is recurring if it appears in at least ``min_documents`` documents. A line of at least ``long_tokens``
    tokens is recurring if it appears verbatim in two. A line matches a template if the template's fixed tokens cover
    at least ``min_similarity`` of the line's tokens and ``min_fixed_share`` of their characters.

    With ``keep_first``, the document with the smallest id keeps its lines, so heavily duplicated text is not lost
    entirely. With ``spare_copies``, its exact duplicates also keep their long lines, so a later step can still
    deduplicate them at document level.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    parts: int = 4
    min_similarity: float = 0.7
    min_fixed_share: float = 0.3
    keep_first: bool = True
    long_tokens: int = 20
    spare_copies: bool = False

    def __post_init__(self):
        if (
            self.min_documents < 2
            or self.leading_tokens < 0
            or self.parts < 1
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "need min_documents >= 2, leading_tokens >= 0, parts >= 1 and 0 < min_similarity <= 1"
            )


def drop_recurring_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove recurring lines from ``text`` and record their zero-based line numbers in ``dropped_lines``.

    ``copied_share`` is the fraction of characters removed as long lines that appear verbatim in another document.
    Blank lines and lines that repeat only within one document are always kept. Null text stays null, and a text
    with all lines removed becomes empty. Duplicate rows count as one document and are rewritten identically. Null
    ids sort last, and all documents tied for the smallest id keep their lines. Long texts get no special handling.
    All rows and other columns are preserved, and empty input gives empty output. Existing ``dropped_lines`` and
    ``copied_share`` columns are overwritten. Only texts that have a line removed are shuffled.
    """
    lines = checkpoint(_parse_lines(documents, settings))
    templates = broadcast_if_small(_learn_templates(documents, lines, settings))
    templated = lines.join(templates, "shape", "left").selectExpr(
        *_LINE_KEYS, "coalesce(template, shape) AS template"
    )
    docs_by_template = (
        templated.select("template", "id", "digest").distinct().groupBy("template")
    )
    recurring = docs_by_template.agg(
        count("*").alias("documents"), F.min("id").alias("first_id")
    )
    recurring = broadcast_if_small(
        recurring.filter(col("documents") >= settings.min_documents).drop("documents")
    )
    to_drop = templated.join(recurring, "template")
    to_drop = to_drop.filter("id > first_id") if settings.keep_first else to_drop
    to_drop = to_drop.selectExpr(*_LINE_KEYS, "0 AS copied_chars").union(
        _find_repeated_long_lines(lines, settings)
    )

    key_col = temp_column_name()
    dropped_col = temp_column_name()
    copied_chars_col = temp_column_name()
    dropped_lines = collect_set(struct("line_no", "copied_chars"))
    drops_by_document = to_drop.groupBy(struct("id", "digest").alias(key_col)).agg(
        array_distinct(dropped_lines["line_no"]).alias(dropped_col),
        aggregate(
            dropped_lines["copied_chars"], lit(0), lambda total, chars: total + chars
        ).alias(copied_chars_col),
    )

    def rebuild_text(text_lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(text_lines) - 1), dropped_col
        )
        return array_join(
            transform(retained_indices, lambda index: get(text_lines, index)), "\n"
        )

    # Pass the split as a lambda argument so it runs once. As a column, a later filter would re-evaluate it per line.
    cleaned_text = transform(array(split("text", "\n")), rebuild_text)[0]
    return (
        left_join_sparse(
            documents.withColumn(key_col, document_key()),
            checkpoint(drops_by_document),
            key_col,
        )
        .withColumn(
            "copied_share",
            coalesce(try_divide(copied_chars_col, length("text")), lit(0.0)),
        )
        .withColumn(
            "text",
            when(col(dropped_col).isNotNull(), cleaned_text).otherwise(col("text")),
        )
        .withColumn(
            "dropped_lines",
            coalesce(sort_array(dropped_col), array().cast("array<int>")),
        )
        .drop(key_col, dropped_col, copied_chars_col)
    )


def _find_repeated_long_lines(
    lines: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the keys and lengths of long lines to drop because they appear verbatim in another document."""
    long_lines = lines.filter("literal IS NOT NULL")
    doc_key = struct("id", "digest")
    doc_bounds = long_lines.groupBy("literal").agg(
        F.min(doc_key).alias("first"), F.max(doc_key).alias("last")
    )
    duplicates = long_lines.join(
        broadcast_if_small(doc_bounds.filter("first != last").drop("last")), "literal"
    )
    if settings.keep_first:
        duplicates = duplicates.filter("id > first.id")
        duplicates = (
            duplicates.filter("digest != first.digest")
            if settings.spare_copies
            else duplicates
        )
    return duplicates.select(*_LINE_KEYS, "chars")


def _tokenize_line(line: Column, settings: LineDedupSettings) -> Column:
    """Tokenise a line, masking obvious variable fields unless too little fixed text would remain."""
    token_char = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]"
    field_pattern = rf"(?<!{token_char})[^\s{_UNSPACED_SCRIPT_RANGES}{_FIELD_MARKER_CHARS}]*+[{_FIELD_MARKER_CHARS}]{token_char}*+"
    fixed_text = regexp_replace(line, field_pattern, "")
    should_mask = (
        length(fixed_text) >= length(line) * settings.min_fixed_share
    ) & fixed_text.rlike(r"\p{L}")
    masked = when(
        line.rlike(f"[{_FIELD_MARKER_CHARS}]"),
        when(should_mask, regexp_replace(line, field_pattern, "<*>")),
    )
    return regexp_extract_all(coalesce(masked, line), lit(r"\S+"), 0)


def _explode_lines(documents: DataFrame) -> DataFrame:
    keyed = documents.select(document_key().alias("document"), "text")
    return keyed.select(
        "document.*", posexplode(split("text", "\n")).alias("line_no", "line")
    )


def _parse_lines(documents: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return each non-blank line's keys and length, with hashes of its shape, branches and, if long, its text."""
    line = col("line")
    lines = (
        _explode_lines(documents)
        .filter(line.rlike(r"\S"))
        .withColumn("tokens", _tokenize_line(line, settings))
    )
    n_leading = settings.leading_tokens
    n_parts = settings.parts
    leaf = xxhash64(size("tokens"), F.slice("tokens", 1, n_leading))
    n_remaining = greatest(size("tokens") - n_leading, lit(0))
    bounds = [
        (n_leading + 1 + n_remaining * part / n_parts).cast("int")
        for part in range(n_parts + 1)
    ]
    branches = [
        xxhash64(leaf, start, F.slice("tokens", start, end - start))
        for start, end in pairwise(bounds)
    ]
    unmasked = when(
        array_contains("tokens", "<*>"), regexp_extract_all("line", lit(r"\S+"), 0)
    )
    literal_hash = when(
        size("tokens") >= settings.long_tokens, xxhash64(coalesce(unmasked, "tokens"))
    )
    hashes = literal_hash.alias("literal"), array_distinct(array(*branches)).alias(
        "branches"
    )
    return lines.select(*_LINE_KEYS, length(line).alias("chars"), *hashes).withColumn(
        "shape", xxhash64("branches")
    )


def _learn_templates(
    documents: DataFrame, lines: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return ``(shape, template)`` for each shape that matches the template of a branch with multiple shapes."""
    members = checkpoint(_find_branch_members(documents, lines, settings))
    tokens = members.select(
        "branch",
        "branch_lines",
        "lines",
        posexplode("tokens").alias("position", "token"),
    )
    token_counts = tokens.groupBy("branch", "branch_lines", "position", "token").agg(
        F.sum("lines").alias("votes")
    )
    templates = (
        token_counts.filter("2 * votes > branch_lines")
        .groupBy("branch")
        .agg(expr("sort_array(collect_list(struct(position, token))) AS fixed"))
    )
    matched_tokens = expr(
        "filter(fixed, field -> get(tokens, field.position) = field.token).token"
    )
    fixed_share = length(array_join(matched_tokens, "")) / length(
        array_join("tokens", "")
    )
    is_match = (size(matched_tokens) / size("tokens") >= settings.min_similarity) & (
        fixed_share >= settings.min_fixed_share
    )
    matches = members.join(checkpoint(templates), "branch").filter(is_match)
    best_match = F.max(
        struct("branch_lines", xxhash64(size("tokens"), "fixed").alias("template"))
    )
    return matches.groupBy("shape").agg(best_match["template"].alias("template"))


def _find_branch_members(
    documents: DataFrame, lines: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the shapes, with line counts and tokens, of each branch that could have a recurring template."""
    exploded = lines.withColumn("branch", explode("branches"))
    has_multiple_shapes = (F.min("shape") < F.max("shape")).alias("varied")
    branches = exploded.groupBy("branch").agg(
        count("*").alias("branch_lines"), has_multiple_shapes
    )
    branches = branches.filter(
        col("varied") & (col("branch_lines") >= settings.min_documents)
    )
    branches = checkpoint(branches.drop("varied"))
    shapes = bloom_filter(exploded, branches, ["branch"]).groupBy("branch", "shape")
    shapes = shapes.agg(
        count("*").alias("lines"), F.min(struct(*_LINE_KEYS)).alias("example")
    )
    shapes = checkpoint(
        shapes.select("branch", "shape", "lines", "example.*").join(branches, "branch")
    )
    examples = bloom_filter(
        _explode_lines(documents), shapes, _LINE_KEYS
    ).dropDuplicates(_LINE_KEYS)
    return (
        examples.join(shapes, _LINE_KEYS)
        .withColumn("tokens", _tokenize_line(col("line"), settings))
        .drop("line", *_LINE_KEYS)
    )
