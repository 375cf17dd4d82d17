"""ATC labelling expressions for dispensed drugs.

Two definitions coexist, as in the study protocol:

* ``label`` cleans the code (trim, upper-case), tries the exact code lists first and then the psychotropic
  group prefixes; unmatched codes are ``other`` and a null or empty code is ``unknown``.
* ``enrichment`` uses the code exactly as given; unmatched codes are ``other_psychotropic`` when they start
  with N05, N06 or N07B and ``non_psychotropic`` otherwise.

``prefix_class`` is the configured-prefix definition, the only one that yields ``antipsychotic``.
``label`` and ``prefix_class`` read a column that already holds the cleaned code (see ``clean_code``);
each function returns columns built from single SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from toxsurv.functions import codebooks as cb
from toxsurv.functions.cleaning import WHITE_SPACE
from toxsurv.functions.sqltext import case, ident, in_list, quote, starts_with_any

def clean_sql(code_col: str) -> str:
    """Trimmed, upper-cased code."""
    return f"upper(btrim({ident(code_col)}, {quote(WHITE_SPACE)}))"


def clean_code(code_col: str) -> Column:
    return F.expr(clean_sql(code_col))


def _exact_class(c: str) -> str:
    return case([(in_list(c, codes), quote(label)) for label, codes in cb.ATC_EXACT_CODES])


def label(clean_col: str) -> dict[str, Column]:
    """Cleaned-code labels: ``is_psychotropic``, ``drug_class`` and ``group_name``."""
    c = ident(clean_col)
    empty = f"({c} IS NULL OR {c} = '')"
    exact = _exact_class(c)
    group_prefix = case([(f"startswith({c}, {quote(p)})", quote(g)) for p, g in cb.ATC_PSYCHOTROPIC_GROUPS])
    exact_group = case([(f"({exact}) = {quote(cls)}" + (f" AND startswith({c}, {quote(p)})" if p else ""), quote(g))
                        for cls, p, g in cb.ATC_EXACT_GROUPS])
    listed = in_list(c, [code for _, codes in cb.ATC_EXACT_CODES for code in codes])
    drug_class = case([(empty, "'unknown'"), (listed, exact), (f"({group_prefix}) IS NOT NULL", "'other_psychotropic'")],
                      "'other'")
    group_name = case([(empty, "CAST(NULL AS STRING)"), (listed, exact_group)], group_prefix)
    is_psychotropic = f"(NOT {empty} AND ({listed} OR ({group_prefix}) IS NOT NULL))"
    return {"is_psychotropic": F.expr(is_psychotropic), "drug_class": F.expr(drug_class),
            "group_name": F.expr(group_name)}


def enrichment(code_col: str) -> dict[str, Column]:
    """Exact-as-given labels: five class flags, ``is_psychotropic`` and ``drug_class``."""
    c = ident(code_col)
    flags = {f"is_{cls}": F.expr(in_list(c, codes)) for cls, codes in cb.ATC_EXACT_CODES}
    psychotropic = starts_with_any(c, cb.ATC_PSYCHOTROPIC_PREFIXES)
    drug_class = f"coalesce({_exact_class(c)}, CASE WHEN {psychotropic} THEN 'other_psychotropic' END, 'non_psychotropic')"
    return {**flags, "is_psychotropic": F.expr(psychotropic), "drug_class": F.expr(drug_class)}


def prefix_class(clean_col: str) -> Column:
    """Class by configured prefix; a non-empty unmatched code is ``other``, null or empty gives null."""
    c = ident(clean_col)
    chain = case([(starts_with_any(c, prefixes), quote(label_)) for label_, prefixes in cb.ATC_PREFIX_CLASSES], "'other'")
    return F.expr(f"CASE WHEN {c} IS NOT NULL AND {c} <> '' THEN {chain} END")
