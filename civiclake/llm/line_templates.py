"""Remove lines that match templates recurring across documents, using only built-in Spark functions.

Templates are mined with a fixed-depth tree, as in He et al., "Drain: An Online Log Parsing Approach with Fixed Depth
Tree" (2017). Obviously variable tokens are masked, each line is routed to a leaf by its token count and leading
tokens, and fields that vary within the leaf become wildcards. The paper's parser processes lines sequentially. Here a
field is variable if its support in the leaf is much lower than that of the rest of its line, so results are
independent of line order and leaves of any size only need aggregations.

Lines are shuffled as hashes. The full texts are shuffled once, to join them with the line numbers to drop.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from civiclake.functions import bind
from civiclake.llm.columns import unique_column_name
from civiclake.llm.spread import salted_join
from civiclake.operators.joins import prefilter_by_keys
from civiclake.storage import materialize, stored

WILDCARD = "<*>"

# A token containing a digit, an at sign or a URL scheme is treated as variable regardless of its position.
_VARIABLE_MARKER_PATTERN = r"[0-9@]|://"
_VARIABLE_TOKEN_PATTERN = rf"(?<!\S)\S*?(?:{_VARIABLE_MARKER_PATTERN})\S*"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and thresholds for generalising lines into templates.

    Masking applies only if at least half of a line's tokens remain unmasked. Additional fields become wildcards as
    long as a `similarity` fraction of the fields, and at least `min_constants`, remain constant. Every token is a
    field, regardless of line length. A line that cannot be generalised is its own template.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_constants: int = 5

    def parse(self, line: Column) -> Column:
        """Return a struct with hashes of the line's `leaf`, masked token sequence (`shape`) and `fields`."""
        return bind(_tokenize_and_mask(line), self._describe)

    def _describe(self, tokens: Column) -> Column:
        n_tokens = size(tokens).cast("long")
        return struct(
            xxhash64(n_tokens, F.slice(tokens, 1, self.leading_tokens)).alias("leaf"),
            xxhash64(tokens).alias("shape"),
            transform(tokens, lambda token: F.hash(token)).alias("fields"),
        )

    def template(self, fields: Column, n_fields: Column, min_support: int) -> Column:
        """Return a shape's template hash, given its frequent `fields` sorted by descending support in the leaf.

        The fraction that must remain constant is relative to all `n_fields` of the shape, including infrequent ones.
        """
        n_required = greatest(
            ceil(n_fields * self.similarity - 1e-9), lit(self.min_constants)
        ).cast("int")

        def hash_constants(ref_support: Column) -> Column:
            constants = F.filter(
                fields,
                lambda field: field.support
                >= greatest(ref_support / 2, lit(min_support)),
            )
            return when(
                ref_support >= min_support, xxhash64(array_sort(constants.field))
            )

        return coalesce(
            bind(try_element_at(fields, n_required).support, hash_constants), "shape"
        )


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 5,
    tree: TemplateTree = TemplateTree(),
    *,
    keep_first: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop lines whose template occurs in at least `min_documents` documents.

    The 0-based numbers of the removed lines are added as `dropped_lines`. Documents with identical text, including
    duplicate rows, count once and have the same lines removed. With `keep_first`, the document with the smallest `key`
    retains its lines for each template, so no passage is removed from the corpus entirely. Tied rows all retain them,
    and rows with a null key never do.

    Lines are split on line feeds. Blank lines and all other whitespace are preserved. Null text stays null, and a text
    with every line removed becomes an empty string. Empty input returns an empty DataFrame.
    """
    row_id_col = unique_column_name(docs, "_row")
    dropped_col = unique_column_name(docs, "_dropped")
    texts = docs.select(col(key).alias("id"), col(text).alias("text"))
    lines_to_drop = _find_lines_to_drop(texts, min_documents, tree, keep_first).toDF(
        row_id_col, dropped_col
    )
    dropped = col(dropped_col)

    def remove_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), dropped)
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    cleaned_text = when(dropped.isNull(), col(text)).otherwise(
        bind(split(text, "\n"), remove_lines)
    )
    return (
        docs.withColumn(row_id_col, _row_identity(col(key), xxhash64(text)))
        .join(lines_to_drop, row_id_col, "left")
        .withColumns(
            {
                text: cleaned_text,
                "dropped_lines": coalesce(dropped, array().cast("array<int>")),
            }
        )
        .drop(row_id_col, dropped_col)
    )


def _row_identity(key: Column, text_hash: Column) -> Column:
    """Build a join key that distinguishes rows with duplicate or null keys and avoids skew from duplicate texts."""
    return concat_ws(":", F.hex(text_hash), key.cast("string"))


def _tokenize(line: Column) -> Column:
    return array_remove(split(line, r"\s+"), "")


def _tokenize_and_mask(line: Column) -> Column:
    masked_tokens = bind(
        _tokenize(regexp_replace(line, _VARIABLE_TOKEN_PATTERN, WILDCARD)),
        lambda tokens: when(
            2 * size(array_remove(tokens, WILDCARD)) >= size(tokens), tokens
        ),
    )
    return coalesce(
        when(line.rlike(_VARIABLE_MARKER_PATTERN), masked_tokens), _tokenize(line)
    )


@stored
def _find_lines_to_drop(
    texts: DataFrame, min_documents: int, tree: TemplateTree, keep_first: bool
) -> DataFrame:
    """Return the row ID and the line numbers to drop for each affected row."""
    lines = _parse_candidate_lines(texts, min_documents, tree)
    line_keys = ["id", "text_hash", "number"]
    templates = _assign_templates(lines, min_documents, tree)
    matched = materialize(
        salted_join(
            lines.select(*line_keys, "shape"),
            templates,
            "shape",
            frequency="lines",
            by=line_keys,
        ).select(*line_keys, "template")
    )
    recurring = materialize(
        _aggregate_line_counts(matched, "template").where(
            col("documents") >= min_documents
        )
    )
    dropped = salted_join(
        matched, recurring, "template", frequency="lines", by=line_keys
    )
    if keep_first:
        dropped = dropped.where(col("id").isNull() | (col("id") != col("first")))
    row_id = _row_identity(col("id"), col("text_hash"))
    return dropped.groupBy(row_id.alias("row")).agg(
        sort_array(collect_set("number")).alias("numbers")
    )


def _aggregate_line_counts(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct text count (`documents`), line count (`lines`) and minimum ID (`first`) per group."""
    return (
        lines.groupBy(*group_cols, "text_hash")
        .agg(count("*").alias("lines"), F.min("id").alias("first"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("documents"),
            F.sum("lines").alias("lines"),
            F.min("first").alias("first"),
        )
    )


def _parse_candidate_lines(
    texts: DataFrame, min_documents: int, tree: TemplateTree
) -> DataFrame:
    """Parse non-blank lines and filter out leaves with too few lines to contain a recurring template."""
    lines = materialize(
        texts.withColumn("text_hash", xxhash64("text"))
        .select(
            "id", "text_hash", posexplode(split("text", "\n")).alias("number", "line")
        )
        .where(col("line").rlike(r"\S"))
        .select("id", "text_hash", "number", inline(array(tree.parse(col("line")))))
    )
    frequent_leaves = materialize(
        lines.groupBy("leaf").count().where(col("count") >= min_documents)
    )
    prefiltered = prefilter_by_keys(lines, "leaf", to=frequent_leaves)
    candidates = salted_join(
        prefiltered,
        frequent_leaves,
        "leaf",
        frequency="count",
        by=["id", "text_hash", "number"],
    )
    return materialize(candidates.drop("count"), replacing=lines)


def _assign_templates(
    lines: DataFrame, min_documents: int, tree: TemplateTree
) -> DataFrame:
    """Return the `template` and line count (`lines`) for each `shape`."""
    shapes = materialize(_aggregate_line_counts(lines, "shape", "leaf", "fields"))
    fields = shapes.select("*", posexplode("fields").alias("position", "value")).select(
        "shape", "documents", xxhash64("leaf", "position", "value").alias("field")
    )
    frequent_fields = materialize(
        fields.groupBy("field")
        .agg(F.sum("documents").alias("support"), count("*").alias("shapes"))
        .where(col("support") >= min_documents)
    )
    field_support = (
        salted_join(
            fields.drop("documents"),
            frequent_fields,
            "field",
            frequency="shapes",
            by=["shape"],
        )
        .groupBy("shape")
        .agg(
            sort_array(collect_list(struct("support", "field")), asc=False).alias(
                "supported"
            )
        )
    )
    template = tree.template(col("supported"), size("fields"), min_documents)
    return materialize(
        shapes.join(field_support, "shape", "left").select(
            "shape", "lines", template.alias("template")
        )
    )
