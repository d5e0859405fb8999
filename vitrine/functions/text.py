"""Text rules: complaint reasons, placeholders, city keys and word splitting."""

from __future__ import annotations

import re
import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Arrow-batched helpers below are shipped to Python workers by value, so the
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Placeholder texts written into missing review fields and product categories.
TITLE_PLACEHOLDER = "Sem título"
MESSAGE_PLACEHOLDER = "Sem comentário"
CATEGORY_PLACEHOLDER = "sem_categoria"
UNCATEGORIZED = "uncategorized"

# Complaint reasons for one-star reviews, highest priority first: (label, keywords).
# Keywords are unanchored, case-insensitive (Unicode case) and accent-sensitive.
COMPLAINT_RULES: list[tuple[str, list[str]]] = [
    ("Atendimento do Vendedor", ["não respondeu", "vendedor", "atendimento", "suporte", "ignorou"]),
    ("Produto com Defeito", ["quebrado", "defeito", "danificado", "parou", "não funciona", "estragado"]),
    ("Produto Incorreto / Divergente", ["diferente", "errado", "não era", "anúncio", "descrição", "falso"]),
    ("Problemas Logísticos", ["não recebi", "não chegou", "entrega", "atras", "demorou", "prazo"]),
]
COMPLAINT_DEFAULT = "Outros / Sem detalhe suficiente"

# Installment labels for card payments.
INSTALLMENTS_LABEL = "Parcelado (>1x)"
AT_ONCE_LABEL = "À Vista (1x)"

# Delivery labels for the late flag.
LATE_LABEL = "Atrasado"
ON_TIME_LABEL = "No Prazo"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def contains_any(text: str | Column, keywords: list[str]) -> Column:
    """Case-insensitive (Unicode) substring match on any keyword; null text gives false."""
    pattern = "(?iu)" + "|".join(re.escape(k) for k in keywords)
    return F.coalesce(_c(text).rlike(pattern), F.lit(False))


def complaint_reason(text: str | Column) -> Column:
    """The first rule group whose keywords occur in the text, else the default label."""
    expr = None
    for label, keywords in COMPLAINT_RULES:
        cond = contains_any(text, keywords)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(COMPLAINT_DEFAULT))


def installment_label(n: str | Column) -> Column:
    """More than one installment is paid in installments; anything else (0, 1, null) is at once."""
    return F.when(_c(n) > 1, F.lit(INSTALLMENTS_LABEL)).otherwise(F.lit(AT_ONCE_LABEL))


def late_label(flag: str | Column) -> Column:
    return F.when(_c(flag), F.lit(LATE_LABEL)).otherwise(F.lit(ON_TIME_LABEL))


def _fold_city(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return " ".join(stripped.lower().split())


@F.pandas_udf(T.StringType())
def city_key(cities: pd.Series) -> pd.Series:
    """City text folded for grouping: NFD without combining marks, lower case,
    trimmed, inner white space collapsed.  Spark has no Unicode normalization
    function, so this small per-value helper runs in Arrow batches."""
    return cities.map(_fold_city, na_action="ignore")


@F.pandas_udf(T.StringType())
def nfc_lower(texts: pd.Series) -> pd.Series:
    """Text in Unicode NFC form, lower-cased (Arrow-batched helper)."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t).lower(), na_action="ignore")


# A word is a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def words(text: str | Column) -> Column:
    """Array of the words of a text."""
    return F.regexp_extract_all(_c(text), F.lit(WORD_PATTERN), 0)
