"""Removes boilerplate lines by mining templates with a fixed-depth tree, as in log parsing.

Each line is routed to a leaf by its token count and then by its leading tokens, with any token that
contains a digit treated as a wildcard. Within a leaf, tokens that many lines share at the same
position are constants, and the rest are variable fields: "Last edited by Ann on Monday" becomes
"Last edited by <*> on <*>". Templates are based on counts rather than input order, so the result
does not depend on partitioning. The implementation uses only native Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    get,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from hailwind.functions.columns import let
from hailwind.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    join_document_results,
    join_aggregate,
    select_keyed_texts,
    checkpoint_stage,
    split_words,
)
from hailwind.operators.caching import with_pushdown_barrier
from hailwind.operators.joins import lookup_join

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for parsing lines and detecting recurring templates.

    - ``leading_tokens``: the number of tree levels below the token count.
    - ``min_similarity``: the fraction of a line's remaining tokens that must be constants for the
      rest to become wildcards. Otherwise the line is its own template.
    - ``min_documents``: the number of distinct texts a template must appear in. Exact duplicates
      count once, so duplicating a document does not turn its lines into boilerplate.
    - ``keep_first``: whether to keep a template's lines in the text with the smallest id. This
      preserves one copy of content shared by many near-duplicates.
    """

    leading_tokens: int = 3
    min_similarity: float = 0.5
    min_documents: int = 10
    keep_first: bool = True


def clean_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the cleaned ``text`` for each input row.

    Lines are split on line feeds. Blank lines are always kept, and kept lines are never modified.
    A null text becomes empty, and an empty text has no lines. Null ids sort last, and ties between
    ids are broken by text hash. Duplicate rows count once and get the same result.
    Other columns are ignored, and empty input returns no rows.
    """
    return _drop_template_lines(docs, config).select(
        "doc_id", "n_lines", "n_dropped", "text"
    )


def remove_boilerplate(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return ``docs`` with all its columns, and ``text`` cleaned as in :func:`clean_lines`.

    Documents that lose all their words are filtered out. Documents with no dropped lines are
    unchanged, so a null text stays null.
    """
    is_unchanged = col("n_dropped") == 0
    text = when(~col("had_no_text"), col("text"))
    doc_without_text = struct("*").withField("text", lit(""))
    return (
        with_pushdown_barrier(
            _drop_template_lines(
                docs, config, document=doc_without_text, had_no_text=isnull("text")
            )
        )
        .filter(is_unchanged | col("text").rlike(WORD_PATTERN))
        .select(col("document").withField("text", text).alias("document"))
        .select("document.*")
    )


def find_recurring_templates(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return each boilerplate ``template`` with its document frequency, ``n_documents``."""
    return _aggregate_recurring_templates(
        _assign_line_templates(docs, config), config
    ).select("template", "n_documents")


def _drop_template_lines(
    docs: DataFrame, config: TemplateTreeConfig, **passthrough_cols: Column
) -> DataFrame:
    lines = _assign_line_templates(docs, config)
    dropped_lines = join_aggregate(
        lines, _aggregate_recurring_templates(lines, config), "template"
    )
    if config.keep_first:
        dropped_lines = dropped_lines.filter(col("text_hash") != col("first_text"))
    dropped_lines = checkpoint_stage(
        dropped_lines.groupBy(*DOCUMENT_KEY).agg(
            collect_set("line_no").alias("dropped")
        )
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), col("dropped")
        )
        return array_join(
            transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    text = col("text")
    text_lines = split("text", "\n")
    rows = join_document_results(
        select_keyed_texts(docs, **passthrough_cols),
        dropped_lines,
        DOCUMENT_KEY,
        "left",
    )
    return rows.select(
        "doc_id",
        when(text != "", size(text_lines)).otherwise(0).cast("long").alias("n_lines"),
        zeroifnull(array_size("dropped")).cast("long").alias("n_dropped"),
        when(isnull("dropped"), text)
        .otherwise(let(text_lines, rebuild_text))
        .alias("text"),
        *passthrough_cols,
    )


def _aggregate_recurring_templates(
    lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    return (
        lines.groupBy("template", "text_hash")
        .agg(F.min("order_id").alias("order_id"))
        .groupBy("template")
        .agg(
            count("*").alias("n_documents"),
            F.min(struct("order_id", "text_hash"))["text_hash"].alias("first_text"),
        )
        .filter(col("n_documents") >= config.min_documents)
    )


def _assign_line_templates(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Assign a ``template`` to lines whose leaf has at least ``min_documents`` distinct texts."""
    lines = _route_lines_to_leaves(docs, config)
    frequent_leaves = checkpoint_stage(
        lines.groupBy("leaf")
        .agg(count_distinct("text_hash").alias("n_texts"))
        .filter(col("n_texts") >= config.min_documents)
        .select("leaf")
    )
    shape = array_join(let(split_words(col("line")), _line_shape), " ")
    lines = lookup_join(lines, frequent_leaves, "leaf", "left_semi")
    lines = checkpoint_stage(lines.withColumn("shape", shape).drop("line"))

    shapes = lines.groupBy("leaf", "shape").agg(
        count_distinct("text_hash").alias("n_texts")
    )
    templates = _extract_templates(
        checkpoint_stage(shapes.withColumn("shape_id", _shape_id())), config
    )
    lines = lines.select(
        *DOCUMENT_KEY, "text_hash", "line_no", _shape_id().alias("shape_id")
    )
    return checkpoint_stage(
        join_aggregate(lines, templates, "shape_id").drop("shape_id")
    )


def _route_lines_to_leaves(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return every non-blank line, with a hash of its path through the tree as ``leaf``."""

    def hash_leaf_path(tokens: Column) -> Column:
        leading_tokens = (
            _mask_numeric_token(get(tokens, position))
            for position in range(config.leading_tokens)
        )
        return xxhash64(size(tokens), *leading_tokens)

    hashed_docs = select_keyed_texts(docs).withColumn("text_hash", xxhash64("text"))
    exploded_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    lines = hashed_docs.select(*DOCUMENT_KEY, "text_hash", exploded_lines).filter(
        col("line").rlike(WORD_PATTERN)
    )
    return with_pushdown_barrier(
        lines.withColumn("leaf", let(split_words(col("line")), hash_leaf_path))
    )


def _extract_templates(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return ``shape_id`` and ``template`` for the distinct line shapes in each leaf.

    A token's support is the number of lines in the leaf that have it at the same position. A line's
    ``backing`` is the support reached by the required fraction of its tokens, which approximates
    its cluster size. Tokens with at most half that support become wildcards. Lines with ``backing``
    below ``min_documents`` cannot recur even verbatim, and are filtered out.
    """
    exploded_tokens = posexplode(split("shape", " ")).alias("place", "token")
    tokens = shapes.select("leaf", "shape_id", "n_texts", exploded_tokens)
    token_key = ["leaf", "place", "token"]
    token_support = tokens.groupBy(*token_key).agg(F.sum("n_texts").alias("support"))
    shapes_with_support = (
        join_aggregate(tokens.drop("n_texts"), token_support, token_key)
        .groupBy("shape_id")
        .agg(
            sort_array(collect_list(struct("place", "token", "support"))).alias(
                "tokens"
            )
        )
    )

    n_leading = least(size("tokens"), lit(config.leading_tokens))
    n_required = n_leading + ceil(
        (size("tokens") - n_leading) * config.min_similarity
    ).cast("int")
    line_support = get(
        sort_array("tokens.support", asc=False), greatest(n_required - 1, lit(0))
    )
    template_tokens = transform(
        "tokens",
        lambda t: when(2 * t.support > col("backing"), t.token).otherwise(WILDCARD),
    )
    return (
        with_pushdown_barrier(shapes_with_support.withColumn("backing", line_support))
        .filter(col("backing") >= config.min_documents)
        .select("shape_id", array_join(template_tokens, " ").alias("template"))
    )


def _line_shape(tokens: Column) -> Column:
    """Mask a line's numeric tokens, unless it is mostly numeric and so likely a row of data."""
    is_mostly_numeric = 2 * size(F.filter(tokens, _has_digit)) > size(tokens)
    return when(is_mostly_numeric, tokens).otherwise(
        transform(tokens, _mask_numeric_token)
    )


def _shape_id() -> Column:
    return xxhash64("leaf", "shape")


def _has_digit(token: Column) -> Column:
    return token.rlike("[0-9]")


def _mask_numeric_token(token: Column) -> Column:
    return when(_has_digit(token), WILDCARD).otherwise(token)
