"""Names that differ only in spelling, found without comparing all pairs.

Names are compared by their forms: lower-cased words of letters and digits, without legal
endings. Two forms may differ by one edit for every CHARS_PER_EDIT characters of the longer
one, and their digits must agree.

If a form turns into another by at most k edits, then of any k + 1 pieces it is cut into at
least one stands in the other one unchanged, shifted by no more than the edits around it.
So each form is stored by its pieces, others look up the stretches that could be one, and
only pairs that share a piece are measured. Pieces hold seven characters or more, which few
forms share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHARS_PER_EDIT = 15
#: Last words that say nothing of a company's identity.
LEGAL_ENDINGS = ("inc", "llc", "ltd", "gmbh", "co")


def comparison_form(name: str) -> Column:
    words = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{Nd}]+", " "))
    return F.regexp_replace(words, rf"(?:(?:^| )(?:{'|'.join(LEGAL_ENDINGS)}))+$", "")


def _pieces(forms: DataFrame) -> DataFrame:
    """Each form's pieces for every number of edits that a form at least as long allows."""
    most = f"(size + size DIV {CHARS_PER_EDIT - 1} + 2) DIV {CHARS_PER_EDIT}"
    return (
        forms.where(f"{most} >= 1")
        .selectExpr("form", "digits", "size", f"explode(sequence(greatest(1, size DIV {CHARS_PER_EDIT}), {most})) AS edits")
        .selectExpr("*", "explode(sequence(0, edits)) AS piece")
        .selectExpr("*", "piece * size DIV (edits + 1) AS start", "(piece + 1) * size DIV (edits + 1) AS stop")
        .selectExpr("form", "digits", "edits", "size", "piece", "substring(form, int(start) + 1, int(stop - start)) AS text")
    )


def _stretches(forms: DataFrame) -> DataFrame:
    """The stretches of each form that could be a piece of a form no longer than it."""
    return (
        forms.where(f"size >= {CHARS_PER_EDIT}")
        .selectExpr("form AS other", "digits", "size AS own", f"size DIV {CHARS_PER_EDIT} AS edits")
        .selectExpr("*", "explode(sequence(own - edits, own)) AS size")
        .selectExpr("*", "explode(sequence(0, edits)) AS piece")
        .selectExpr("*", "piece * size DIV (edits + 1) AS start", "(piece + 1) * size DIV (edits + 1) AS stop")
        # Edits before the piece shift it, and those after it make up the rest of the difference.
        .selectExpr("*", "greatest(-piece, own - size - edits + piece, -start) AS low", "least(piece, own - size + edits - piece, own - stop) AS high")
        .where("low <= high")
        .selectExpr("*", "explode(sequence(low, high)) AS shift")
        .selectExpr("other", "digits", "edits", "size", "piece", "substring(other, int(start + shift) + 1, int(stop - start)) AS text")
        .distinct()
    )


def similar_forms(forms: DataFrame) -> DataFrame:
    """Pairs ``form_a < form_b`` of different ``form`` with their ``edits``."""
    sized = forms.select("form").where("form <> ''").distinct().select(
        "form", F.regexp_replace("form", r"[^\p{Nd}]", "").alias("digits"), F.char_length("form").cast("long").alias("size")
    )
    shared = _pieces(sized).join(_stretches(sized), ["digits", "edits", "size", "piece", "text"]).where("form <> other")
    pairs = shared.select(F.least("form", "other").alias("form_a"), F.greatest("form", "other").alias("form_b")).distinct()
    longer = F.greatest(F.char_length("form_a"), F.char_length("form_b"))
    return pairs.withColumn("edits", F.levenshtein("form_a", "form_b")).where(F.col("edits") <= F.floor(longer / CHARS_PER_EDIT))


def name_variants(names: DataFrame) -> DataFrame:
    """Pairs of different ``name`` that probably mean the same: ``name_a`` (the smaller in
    byte order), ``name_b`` and ``edits``, 0 where only case, signs or endings differ.
    Names without letters and digits take no part."""
    formed = names.select("name", comparison_form("name").alias("form")).where("form <> ''").distinct()
    a, b = (formed.select(F.col("name").alias(f"name_{x}"), F.col("form").alias(f"form_{x}")) for x in "ab")
    equal = a.join(b, F.expr("form_a = form_b AND name_a < name_b")).select("name_a", "name_b", F.lit(0).alias("edits"))
    near = similar_forms(formed).join(a, "form_a").join(b, "form_b")
    return equal.unionByName(near.select(F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"), "edits"))
