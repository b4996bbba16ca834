"""Personal-data keywords and the two ways column names are matched to them.

Matching is on column names only: an unflagged dataset can still hold
personal data in its values (see ``value_based_pii_detection``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column-name keywords that suggest personal data, in priority order:
# a mobile number prefix, e-mail, and "nom" (French for surname).
PERSONAL_DATA_KEYWORDS = ("mobile_", "email", "nom")

# Names of columns and fields whose texts name a person or lead to one.
PERSONAL_FIELDS = ("email", "mobile_number", "telephone", "nom", "name", "firstname")


def equals_keyword(name: Column, keywords=PERSONAL_DATA_KEYWORDS) -> Column:
    """Exact, case-sensitive match: ``email`` yes; ``Email``, ``prenom`` no."""
    return name.isin(list(keywords))


def contains_keyword(name: Column, keywords=PERSONAL_DATA_KEYWORDS) -> Column:
    """Case-sensitive substring match: ``email_hash``, ``prenom`` yes; ``Email`` no."""
    out = F.lit(False)
    for k in keywords:
        out = out | name.contains(k)
    return out


def first_keyword(name: Column, keywords=PERSONAL_DATA_KEYWORDS) -> Column:
    """The first keyword, in list order, that ``name`` contains; else null."""
    expr = None
    for k in keywords:
        expr = (F.when(name.contains(k), F.lit(k)) if expr is None
                else expr.when(name.contains(k), F.lit(k)))
    return expr


def matching_keywords(name: Column, keywords=PERSONAL_DATA_KEYWORDS) -> Column:
    """Array of the keywords that ``name`` equals (empty or one element)."""
    return F.filter(F.array(*[F.lit(k) for k in keywords]), lambda k: k == name)
