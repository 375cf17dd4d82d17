"""ICD-9 and ICD-10 labelling expressions for diagnosis codes.

All rules read the code without dots and blanks, upper-cased. A null or empty code is never a case and has
null labels. Class rules are ordered and the first listed prefix that matches wins.

The label functions take the name of a column that already holds the cleaned code (see ``clean_code``), so
the cleaning runs once per row and every rule reads its result; each returns columns built from one SQL
expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from toxsurv.functions import codebooks as cb
from toxsurv.functions.sqltext import case, first_prefix_match, ident, in_list, quote, starts_with_any


def clean_sql(code_col: str) -> str:
    return f"upper(translate({ident(code_col)}, '. ', ''))"


def clean_code(code_col: str) -> Column:
    """The code without dots and blanks, upper-cased."""
    return F.expr(clean_sql(code_col))


def _after_x(c: str) -> str:
    """The character right after the first X, or empty text when there is none."""
    return f"regexp_extract({c}, '(?s)^[^X]*X(.)', 1)"


def _intent(c: str) -> str:
    return case([(f"{_after_x(c)} = {quote(k)}", quote(v)) for k, v in cb.INTENT_BY_CHARACTER.items()])


def _root_between(c: str, lo: int, hi: int) -> str:
    return f"(substring({c}, 1, 3) RLIKE '^[0-9]{{3}}$' AND try_cast(substring({c}, 1, 3) AS INT) BETWEEN {lo} AND {hi})"


def _poisoning(c: str, include_adverse_effects: bool) -> str:
    t_case = f"({c} RLIKE '^T[0-9]{{2}}' AND try_cast(substring({c}, 2, 2) AS INT) BETWEEN 36 AND 50)"
    if not include_adverse_effects:
        adverse = (f"(length({c}) >= 6 AND contains({c}, 'X') AND "
                   f"{in_list(_after_x(c), cb.ADVERSE_INTENT_CHARACTERS)})")
        t_case = f"({t_case} AND NOT {adverse})"
    gate = f"CASE WHEN startswith({c}, 'T') THEN {t_case} ELSE {_root_between(c, 960, 979)} END"
    return f"coalesce({c} IS NOT NULL AND {c} <> '' AND ({gate}), false)"


def _poisoning_system(c: str, is_case: str) -> str:
    return f"CASE WHEN startswith({c}, 'T') THEN 'ICD-10' WHEN {is_case} THEN 'ICD-9' END"


def _basic_class(c: str) -> str:
    icd10 = first_prefix_match(c, cb.BASIC_ICD10_CLASSES, cb.BASIC_FALLBACK_CLASS)
    icd9 = first_prefix_match(c, cb.BASIC_ICD9_CLASSES, cb.BASIC_FALLBACK_CLASS)
    return f"CASE WHEN startswith({c}, 'T') THEN {icd10} ELSE {icd9} END"


def _detailed_class(c: str) -> str:
    rules = [(label, list(icd10) + list(icd9)) for label, icd10, icd9 in cb.DETAILED_CLASSES]
    return first_prefix_match(c, rules, cb.DETAILED_FALLBACK_CLASS)


def _mental_gate(c: str) -> str:
    return (f"coalesce({c} IS NOT NULL AND {c} <> '' AND (startswith({c}, 'F') OR startswith({c}, 'R45851') "
            f"OR {_root_between(c, 290, 319)}), false)")


def _mental_class(c: str) -> str:
    rules = [(label, list(icd10) + list(icd9)) for label, icd10, icd9 in cb.MENTAL_HEALTH_CLASSES]
    return first_prefix_match(c, rules, cb.MENTAL_HEALTH_FALLBACK_CLASS)


def is_poisoning(clean_col: str, include_adverse_effects: bool = False) -> Column:
    """Drug poisoning: ICD-10 T36-T50 or ICD-9 960-979.

    Unless ``include_adverse_effects``, an ICD-10 code of 6 or more characters whose character after the
    first X is 5 (adverse effect) or 6 (underdosing) is not a case.
    """
    return F.expr(_poisoning(ident(clean_col), include_adverse_effects))


def intent(clean_col: str) -> Column:
    """ICD-10 intent from the character after the first X; null when that character has no meaning."""
    return F.expr(_intent(ident(clean_col)))


def basic_labels(clean_col: str) -> dict[str, Column]:
    """Basic poisoning labels of a diagnosis code: flag, coding system, class and intent."""
    c = ident(clean_col)
    is_case = _poisoning(c, include_adverse_effects=False)
    return {
        "is_intoxication": F.expr(is_case),
        "coding_system": F.expr(_poisoning_system(c, is_case)),
        "drug_class": F.expr(f"CASE WHEN {is_case} THEN {_basic_class(c)} END"),
        "intent": F.expr(f"CASE WHEN {is_case} AND startswith({c}, 'T') THEN {_intent(c)} END"),
    }


def detailed_labels(clean_col: str) -> dict[str, Column]:
    """Detailed poisoning labels of a diagnosis code; adverse effects and underdosing count."""
    c = ident(clean_col)
    is_case = _poisoning(c, include_adverse_effects=True)
    return {
        "is_intoxication": F.expr(is_case),
        "coding_system": F.expr(_poisoning_system(c, is_case)),
        "drug_class": F.expr(f"CASE WHEN {is_case} THEN {_detailed_class(c)} END"),
    }


def mental_health_labels(clean_col: str) -> dict[str, Column]:
    """Mental-health flag (F..., R45851, ICD-9 290-319), coding system and class of a diagnosis code."""
    c = ident(clean_col)
    gate = _mental_gate(c)
    system = f"CASE WHEN startswith({c}, 'F') OR startswith({c}, 'R45851') THEN 'ICD-10' ELSE 'ICD-9' END"
    return {
        "is_mental_health": F.expr(gate),
        "coding_system": F.expr(f"CASE WHEN {gate} THEN {system} END"),
        "diagnosis_class": F.expr(f"CASE WHEN {gate} THEN {_mental_class(c)} END"),
    }


def icd9_group(clean_col: str) -> Column:
    """Name of the drug group of an ICD-9 poisoning code; null for any other code."""
    return F.expr(first_prefix_match(ident(clean_col), cb.ICD9_GROUPS, None))


def prefix_filter(clean_col: str, prefixes: list[str]) -> Column:
    """True when the cleaned code starts with one of the prefixes."""
    return F.expr(starts_with_any(ident(clean_col), prefixes))
