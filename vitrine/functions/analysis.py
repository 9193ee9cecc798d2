"""Lexical analysis for product search: normalisation, tokens and terms.

Documents and queries go through the same steps: lower-case, Unicode NFKD
decomposition with combining marks dropped, tokens as runs of two or more
word characters, stop-word removal, then unigrams plus bigrams of
consecutive remaining tokens (so a bigram may span a removed word).

Only rows that contain non-ASCII characters leave the JVM: accent folding
needs Unicode decomposition, which Spark SQL lacks, so those rows go through
an Arrow-batched pandas UDF. ASCII rows are lower-cased by Spark directly.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from vitrine.functions.stopwords import ENGLISH_STOP_WORDS

TOKEN_PATTERN = r"(?U)\w\w+"


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text.lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@pandas_udf(T.StringType())
def fold_accents(texts: pd.Series) -> pd.Series:
    """Lower-case, NFKD-decompose and drop combining marks."""
    return texts.map(_fold, na_action="ignore")


def normalize_for_search(col: Column) -> Column:
    """Lower-cased, accent-free text; Python runs only for non-ASCII rows."""
    return F.when(col.rlike(r"[^\x00-\x7F]"), fold_accents(col)).otherwise(F.lower(col))


def with_terms(df: DataFrame, input_col: str, output_col: str = "terms") -> DataFrame:
    """Add ``output_col``: unigrams and bigrams of the analysed ``input_col``.

    Each step is its own column so the optimizer evaluates the text
    normalisation and tokenisation once per row instead of inlining them into
    every later reference.
    """
    stop = list(ENGLISH_STOP_WORDS)
    norm, toks = f"_{output_col}_norm", f"_{output_col}_toks"
    out = df.withColumn(norm, normalize_for_search(F.col(input_col)))
    out = out.withColumn(
        toks,
        F.filter(
            F.coalesce(
                F.regexp_extract_all(F.col(norm), F.lit(TOKEN_PATTERN), 0),
                F.array().cast("array<string>"),
            ),
            lambda t: ~t.isin(stop),
        ),
    )
    kept = F.col(toks)
    pairs = F.zip_with(
        kept,
        F.slice(kept, 2, F.greatest(F.size(kept), F.lit(1))),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    out = out.withColumn(output_col, F.concat(kept, F.filter(pairs, lambda p: p.isNotNull())))
    return out.drop(norm, toks)
