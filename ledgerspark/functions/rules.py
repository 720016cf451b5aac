"""Turn the category rule table into Catalyst expressions.

The rule table is configuration: a small, bounded list of
``(category_code, priority, rule_no, pattern)``. It is read once on the driver
(size-checked) and compiled into one ``CASE`` expression whose branches test
the categories in priority order. Patterns stay literal, so they are compiled
once per task and evaluated inside whole-stage code generation; no join
against the rule table is needed and nothing per-row leaves the JVM.

Most patterns are plain words. Those are tested as substring searches on the
case-folded text, which is several times faster than a regular expression on
long descriptions; only patterns with regular-expression syntax run through
the case-insensitive, Unicode-aware matcher. Both ignore case letter by letter.

Thousands of plain words would make that expression slow to compile and to run. They
go into one index of all words instead, which finds every one of them in a single pass
over the text, however many there are.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FALLBACK = "OTHER"
NON_EXPENSE = ("INCOME", "TRANSFER")
# Rule tables are configuration; refuse anything that is clearly data-sized.
MAX_RULES = 20_000
# Plain-text patterns from which on the index serves instead of one substring test each.
MANY_WORDS = 500
# Java regex flags: case-insensitive with Unicode case folding (so 'ż' matches 'Ż').
FLAGS = "(?iu)"


# Letters that equal another lower-case letter when case is ignored, though lower-casing keeps them apart.
SAME_LETTER = {
    "µ": "μ", "İ": "i", "ı": "i", "ſ": "s", "\u0345": "ι", "ς": "σ", "ϐ": "β", "ϑ": "θ", "ϕ": "φ", "ϖ": "π", "ϰ": "κ",
    "ϱ": "ρ", "ϵ": "ε", "ᲀ": "в", "ᲁ": "д", "ᲂ": "о", "ᲃ": "с", "ᲄ": "т", "ᲅ": "т", "ᲆ": "ъ", "ᲇ": "ѣ", "ᲈ": "ꙋ", "ẛ": "ṡ",
    "\u1fbe": "ι",
}


def fold(text: Column) -> Column:
    """Text without case: every letter replaced by the lower case of its upper case."""
    # Lower-casing a capital sigma depends on its place in the word, so it goes first.
    special = {**SAME_LETTER, "Σ": "σ"}
    rare = (F.octet_length(text) != F.length(text)) & text.rlike(f"[{''.join(special)}]")
    return F.lower(F.when(rare, F.translate(text, "".join(special), "".join(special.values()))).otherwise(text))


_META = re.compile(r"[.^$|?*+()\[\]{}\\]")


def literal_of(pattern: str) -> str | None:
    """The plain text a pattern matches, without case, or None if it is a real regex.

    Escaped punctuation (``\\.``) counts as plain text.
    """
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            if i + 1 < len(pattern) and not pattern[i + 1].isalnum():
                out.append(pattern[i + 1])
                i += 2
                continue
            return None
        if _META.match(ch):
            return None
        out.append(ch)
        i += 1
    return "".join(SAME_LETTER.get(c, c.lower()) for c in out) or None


def constants(values: list[str]) -> Column:
    """A constant array; one literal, however many values there are."""
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def earliest_word(words: dict[str, int], texts: pa.Array) -> pa.Array:
    """For each text the smallest number of a word that it contains, or null."""
    found = []
    index = word_index(tuple(words.items()))
    for text in texts.to_pylist():
        found.append(min((place for _, place in index.iter(text or "")), default=None))
    return pa.array(found, pa.int32())


@cache
def word_index(words: tuple[tuple[str, int], ...]) -> ahocorasick.Automaton:
    """Built once for each Python worker."""
    index = ahocorasick.Automaton()
    for word, place in words:
        index.add_word(word, place)
    index.make_automaton()
    return index


def pattern_test(text: Column, folded: Column, patterns: list[str]) -> Column | None:
    """True when any pattern is found in the text, case ignored."""
    cond = None
    regexes = []
    for p in patterns:
        lit = literal_of(p)
        if lit is None:
            regexes.append(p)
            continue
        c = folded.contains(lit)
        cond = c if cond is None else cond | c
    if regexes:
        c = text.rlike(FLAGS + "(?:" + "|".join(f"(?:{p})" for p in regexes) + ")")
        cond = c if cond is None else cond | c
    return cond


@dataclass
class Category:
    code: str
    priority: int
    patterns: list[str] = field(default_factory=list)  # rule_no order, duplicates removed


@dataclass
class RuleSet:
    categories: list[Category]  # priority order

    @classmethod
    def from_rows(cls, rows) -> "RuleSet":
        by_code: dict[str, tuple[int, list[tuple[int, str]]]] = {}
        for r in rows:
            prio, pats = by_code.setdefault(r["category_code"], (r["priority"], []))
            by_code[r["category_code"]] = (min(prio, r["priority"]), pats)
            pats.append((r["rule_no"], r["pattern"]))
        cats = []
        for code, (prio, pats) in by_code.items():
            ordered: list[str] = []
            for _, p in sorted(pats):
                if p not in ordered:
                    ordered.append(p)
            cats.append(Category(code, prio, ordered))
        cats.sort(key=lambda c: (c.priority, c.code))
        return cls(cats)

    @classmethod
    def from_table(cls, rules: DataFrame) -> "RuleSet":
        """Read a rule table (bounded configuration) into a rule set."""
        rows = (rules.select("category_code", "priority", "rule_no", "pattern")
                .dropDuplicates().limit(MAX_RULES + 1).collect())
        if len(rows) > MAX_RULES:
            raise ValueError(f"rule table exceeds {MAX_RULES} rows; it must be configuration")
        return cls.from_rows(rows)

    def _ordered(self) -> list[tuple[str, str]]:
        """Category and pattern of all rules, first choice first."""
        return [(c.code, p) for c in self.categories for p in c.patterns]

    def _indexed(self) -> bool:
        return sum(literal_of(p) is not None for _, p in self._ordered()) >= MANY_WORDS

    def first_rule(self, text: Column) -> Column:
        """Place in :meth:`_ordered` of the first rule that ``text`` meets, from the word index; null if there is none."""
        words, found = {}, []
        for place, (_, pattern) in enumerate(self._ordered()):
            word = literal_of(pattern)
            if word is not None:
                words.setdefault(word, place)
            else:
                found.append(F.when(text.rlike(FLAGS + pattern), place))
        earliest = F.arrow_udf(lambda texts: earliest_word(words, texts), "int")
        # Real patterns are few; each tells its own place.
        return F.when(text.rlike(r"(?U)\S"), F.least(earliest(fold(text)), *found, F.lit(None).cast("int")))

    def category(self, text: Column) -> Column:
        """Code of the first category (by priority) with a pattern found in ``text``.

        The case-folded text is bound once per row (a one-element lambda), so
        every rule test shares it even after the optimizer pushes a filter on
        the category into the scan, where common subexpressions are not shared.
        """
        if self._indexed():
            codes = constants([code for code, _ in self._ordered()])
            return F.coalesce(F.get(codes, self.first_rule(text)), F.lit(FALLBACK))
        return F.transform(F.array(F.struct(text.alias("t"), fold(text).alias("l"))),
                           lambda s: self._category(s["t"], s["l"]))[0]

    def _category(self, text: Column, folded: Column) -> Column:
        expr = F.when(~text.rlike(r"(?U)\S"), F.lit(FALLBACK))  # blank, whatever the patterns say
        for c in self.categories:
            if c.patterns:
                expr = expr.when(pattern_test(text, folded, c.patterns), F.lit(c.code))
        return expr.otherwise(F.lit(FALLBACK))

    def matched_pattern(self, text: Column, code: Column) -> Column:
        """The winning category's matching pattern with the smallest rule number."""
        if self._indexed():
            return F.get(constants([pattern for _, pattern in self._ordered()]), self.first_rule(text))
        return F.transform(F.array(F.struct(text.alias("t"), fold(text).alias("l"), code.alias("c"))),
                           lambda s: self._matched_pattern(s["t"], s["c"], s["l"]))[0]

    def _matched_pattern(self, text: Column, code: Column, folded: Column) -> Column:
        expr = None
        for c in self.categories:
            inner = None
            for p in c.patterns:
                cond = pattern_test(text, folded, [p])
                inner = F.when(cond, F.lit(p)) if inner is None else inner.when(cond, F.lit(p))
            if inner is None:
                continue
            cond = code == F.lit(c.code)
            expr = F.when(cond, inner) if expr is None else expr.when(cond, inner)
        return F.lit(None).cast("string") if expr is None else expr

    def priority_of(self, code: Column) -> Column:
        expr = None
        for c in self.categories:
            cond = code == F.lit(c.code)
            expr = F.when(cond, F.lit(c.priority)) if expr is None else expr.when(cond, F.lit(c.priority))
        return F.lit(None).cast("int") if expr is None else expr


def expense_flag(code: Column, amount: Column) -> Column:
    """1 for money out outside INCOME and TRANSFER, else 0 (null amount gives 0)."""
    return F.when(~code.isin(*NON_EXPENSE) & (amount < 0), 1).otherwise(0)


MAX_CATEGORIES = 10_000


@dataclass
class CategoryDim:
    """The category dimension (configuration: one row per category)."""

    rows: list[dict]

    @classmethod
    def from_table(cls, dim: DataFrame) -> "CategoryDim":
        rows = [r.asDict() for r in dim.limit(MAX_CATEGORIES + 1).collect()]
        if len(rows) > MAX_CATEGORIES:
            raise ValueError("category dimension is too large to be configuration")
        return cls(rows)

    def _lookup(self, code: Column, field_name: str, default=None) -> Column:
        m = F.create_map(*[x for r in self.rows for x in (F.lit(r["category_code"]), F.lit(r[field_name]))])
        value = m[code] if self.rows else F.lit(None)
        return value if default is None else F.coalesce(value, F.lit(default))

    def fallback(self, field_name: str):
        for r in self.rows:
            if r["category_code"] == FALLBACK:
                return r[field_name]
        return None

    def label(self, code: Column, fallback: bool = True) -> Column:
        return self._lookup(code, "category_label", self.fallback("category_label") if fallback else None)

    def color(self, code: Column, fallback: bool = True) -> Column:
        return self._lookup(code, "category_color", self.fallback("category_color") if fallback else None)

    def category_id(self, code: Column) -> Column:
        return self._lookup(code, "category_id").cast("int")

    def codes_by_priority(self) -> list[tuple[str, int]]:
        """(code, priority) in priority order, the fallback category last."""
        ordered = sorted(self.rows, key=lambda r: (r["category_code"] == FALLBACK, r["priority"], r["category_code"]))
        return [(r["category_code"], r["priority"]) for r in ordered]
