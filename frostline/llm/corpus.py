"""Document keys, and helpers for joining per-document results back to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions import exprs
from frostline.llm import skew

# Composite key that identifies a document and defines document order. Both columns are non-null.
DOC_KEY = ["id", "twin"]

# The ``id`` assigned to documents with a null ``doc_id``.
NULL_ID_SENTINEL = 2**63 - 1

DOC_KEY_EXPRS = [
    f"coalesce(bigint(doc_id), {NULL_ID_SENTINEL}) AS id",
    "xxhash64(doc_id IS NULL, coalesce(text, '')) AS twin",
]


class Corpus:
    """The distinct documents in a DataFrame with ``doc_id`` and ``text``, with statistics computed in one pass.

    Null text is treated as empty. Rows with the same id and text are duplicates of one document.
    Rows that share only the id are distinct documents, in an arbitrary but deterministic order. Documents
    with a null id sort last.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        texts_df = rows.selectExpr(*DOC_KEY_EXPRS, "coalesce(text, '') AS text")
        self._listings = texts_df.groupBy(*DOC_KEY).agg(
            *exprs("count(*) AS load", "max(octet_length(text)) AS n_bytes")
        )
        self.n_documents, self.n_bytes, self._most_listings = self._listings.selectExpr(
            "count(*)", "coalesce(sum(n_bytes), 0)", "coalesce(max(load), 0)"
        ).first()
        self.texts = self.once_each(texts_df)

    def once_each(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``, which has one row per input row, on ``DOC_KEY``. No-op if the input has no duplicates."""
        return df.dropDuplicates(DOC_KEY) if self._most_listings > 1 else df

    def rows_with(
        self, results_df: DataFrame, columns: str = "*", how: str = "left"
    ) -> DataFrame:
        """Join the input rows to ``results_df``, which must have at most one row per ``DOC_KEY``.

        The selected input ``columns`` are nested in the ``row`` struct to avoid column name collisions.
        """
        keyed_df = self._rows.selectExpr(*DOC_KEY_EXPRS, f"struct({columns}) AS row")
        if self._most_listings <= skew.ROWS_PER_SALT:
            return keyed_df.join(results_df, DOC_KEY, how)
        return skew.skew_join(
            keyed_df, results_df, DOC_KEY, "spark_partition_id()", self._listings, how
        )


def split_words(text: str) -> str:
    """Return a SQL expression that splits ``text`` on ASCII whitespace into an array of non-empty words."""
    # Splitting on a single literal character is twice as fast as a regex, and is enough for most texts.
    needs_regex = " OR ".join(
        f"contains({text}, chr({code_point}))" for code_point in (9, 11, 12, 13)
    )
    return rf"array_remove(IF({needs_regex}, split({text}, '\\s'), split(replace({text}, '\n', ' '), ' ')), '')"


def replace_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct with ``text`` replaced. If ``n_chars`` exists, recompute it where the text changed."""
    row_schema = df.schema["row"].dataType
    row = F.col("row").withField("text", F.col("new_text"))
    if "n_chars" in row_schema.names:
        new_length = F.length("new_text").try_cast(row_schema["n_chars"].dataType)
        is_unchanged = F.col("new_text").eqNullSafe(F.col("row.text"))
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(new_length)
        )
    return (
        df.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )
