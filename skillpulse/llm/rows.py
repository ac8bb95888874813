"""Helpers for passing input rows through an operator, regardless of their column names."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY_COLS = ["doc", "variant"]
_MAX_ID = 2**63 - 1


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_utf8(name: str) -> Column:
    """Return a text column that Python can decode. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def document_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Build the non-null key columns (`DOCUMENT_KEY_COLS`) used to join results back to their input rows.

    Duplicate rows share a key, while rows with the same id but different texts do not. Null ids sort last.
    """
    return {
        "doc": F.coalesce(quoted_col(id_col).cast("long"), F.lit(_MAX_ID)),
        "variant": F.hash(quoted_col(text_col)),
    }


def join_findings(
    docs_df: DataFrame, findings_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a narrow DataFrame of per-document findings on the document key.

    The findings grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return docs_df.join(findings_df.hint("shuffle_hash"), DOCUMENT_KEY_COLS, how)


def row_hash() -> Column:
    """Hash all columns, regardless of type, for use as a deterministic tiebreaker.

    Uses a generator expression because the planner would expand a plain alias for every combination of renamed columns.
    """
    return F.explode(F.array(F.xxhash64(F.struct("*").cast("string"))))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it for each array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


class IsolatedFrame:
    """Wrap a DataFrame to isolate its input columns from an operator's working columns.

    In `rows`, the input columns are renamed by position so that they cannot collide with a working column.
    """

    def __init__(self, input_df: DataFrame, **working_cols: Column):
        self._names = input_df.columns
        self.numbered = [f"_{position}" for position in range(len(self._names))]
        self.rows = input_df.select("*", *working_cols.values()).toDF(
            *self.numbered, *working_cols
        )

    def restore(self, df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
        """Restore the input columns and add `result_cols`, replacing any input column with the same name."""
        results_by_name = {
            name.lower(): value.alias(name) for name, value in result_cols.items()
        }
        columns = [
            results_by_name.get(name.lower(), F.col(temp_name).alias(name))
            for name, temp_name in zip(self._names, self.numbered)
        ]
        input_names = {name.lower() for name in self._names}
        return df.select(
            *columns,
            *(
                value
                for name, value in results_by_name.items()
                if name not in input_names
            ),
        )
