"""Fingerprint documents by spot signatures.

Common words (articles, pronouns, prepositions) stand all over running text but seldom in menus,
tables and banners. Each place where one is followed by a content word gives a signature: the chain
of that content word and the next. The set of a text's signatures is its fingerprint, and its
likeness to another is their Jaccard similarity.

Lists and short texts have few common words. So the beginning of a text is such a place too, and some
content words, chosen by their hash, are anchors like the common ones. Every text then has signatures in
proportion to its length, and one rule holds for all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from authlens.llm.text import let

# The most frequent words of English, German, French and Spanish.
COMMON = (
    "a", "all", "an", "and", "are", "as", "at", "be", "but", "by", "can", "for", "from", "had", "has", "have", "he", "her",
    "his", "i", "if", "in", "is", "it", "its", "not", "of", "on", "or", "she", "so", "that", "the", "their", "there", "they",
    "this", "to", "was", "we", "were", "which", "will", "with", "would", "you",
    "als", "auch", "auf", "aus", "bei", "das", "dem", "den", "der", "des", "die", "ein", "eine", "einen", "einer", "er", "es",
    "für", "ich", "im", "ist", "mit", "nach", "nicht", "sich", "sie", "sind", "und", "von", "war", "wie", "wird", "zu", "zum",
    "au", "aux", "avec", "ce", "dans", "de", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "mais", "ou", "par",
    "pas", "pour", "que", "qui", "se", "son", "sur", "un", "une",
    "al", "como", "con", "del", "el", "las", "lo", "los", "más", "no", "para", "pero", "por", "su", "sus", "y",
)
# One in so many content words is an anchor.
ANCHORS = 4


def spot_signatures(text: Column) -> Column:
    """The signatures of the whole text as distinct sorted numbers.

    Case and punctuation don't count. A text of common words alone has the one chain without words;
    null, empty and wordless texts have no signature. Equal texts have equal signatures.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    common = lambda word: word.isin(*COMMON)
    anchor = lambda word: common(word) | (F.pmod(F.hash(word), F.lit(ANCHORS)) == 0)

    def content(word: Column) -> Column:
        after_anchor = lambda i: (i == 0) | anchor(F.try_element_at(word, F.greatest(i, F.lit(1))))
        marked = F.transform(word, lambda x, i: F.struct(x.alias("word"), after_anchor(i).alias("spot")))
        return F.filter(marked, lambda c: ~common(c["word"]))

    def chains(content: Column) -> Column:
        chain = lambda c, i: F.when(c["spot"], F.hash(c["word"], F.try_element_at(content, i + 2)["word"]))
        return F.sort_array(F.array_distinct(F.array_compact(F.transform(content, chain))))

    def signatures(word: Column) -> Column:
        # Common words alone, or no content word after an anchor.
        return let(let(content(word), chains), lambda found: F.when((F.size(found) > 0) | (F.size(word) == 0), found).otherwise(F.array(F.hash(F.lit("")))))

    return let(words, signatures)


def fingerprint(signatures: Column) -> Column:
    """The signatures as text: eight hexadecimal digits each."""
    return F.array_join(F.transform(signatures, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity (0 to 1) of two signature sets; two empty sets are alike."""
    common = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(common / F.greatest(F.size(a) + F.size(b) - common, F.lit(1)))
