"""Finding licence statements with a positional index of rare words, in SQL functions alone.

Each template is indexed by its words with the highest IDF in the corpus, together with their places
in it. Where a file has such a word, the postings say at which word each template would have to start.
Two postings that agree on a start make a candidate. It is a match if the words there hold all of the
template's key phrases and most of its IDF weight.

All of this happens within each row, so nothing is shuffled but the counts behind the IDF.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, digits

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import literal, literals, is_in
from tradeloom.llm.license_templates import TEMPLATES, Template
from tradeloom.operators.frames import aggregate, project_once, project

# A word is a run of digits, letters a-z and characters beyond ASCII. The other characters are listed
# singly, as Java looks those up in a table but tests ranges one after the other.
WORD = (
    "[^"
    + "".join(
        rf"\x{code:02X}"
        for code in range(128)
        if chr(code) not in digits + ascii_lowercase
    )
    + "]+"
)
MIN_SCORE = 0.7
# A template is indexed by the rarest third of its words, and by at least two.
INDEXED_SHARE = 1 / 3
# A statement may be longer than its template by this share at either end.
SLACK_SHARE = 1 / 4

# Folding the case of all letters is faster than of A-Z alone, and moves no boundary of a word.
_FILE_WORDS = f"regexp_extract_all(lower(coalesce(text, '')), {literal(WORD)}, 0)"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """For each row: `doc_id`, `n_words`, and its `matches` in the order of the templates and then of the text.

    A match has the `template`'s number, its `label`, the word at which it would `start` (from 0), a `score`
    (the share of its IDF weight that is there), and whether it is `exact`, word for word. Every exact
    match is listed. A null or empty text has no words and no matches. Each row is scanned by itself,
    whatever its id; other columns are ignored, and no documents give no rows.
    """
    wordings = [_tokenize(template.wording) for template in templates]
    if not wordings or any(len(words) < 2 for words in wordings):
        raise ValueError("a scan needs templates, each of at least two words")
    idf = _compute_idf(docs, sorted({word for words in wordings for word in words}))
    postings = _build_postings(wordings, idf)

    index = ", ".join(
        f"{literal(word)}, array({', '.join(places)})"
        for word, places in postings.items()
    )
    rare_places = f"array_compact(transform(words, (word, place) -> if({is_in('word', postings)}, place, NULL)))"
    implied = (
        "named_struct('template', posting.template, 'start', place - posting.place)"
    )
    votes = f"flatten(transform({rare_places}, place -> transform(map({index})[words[place]], posting -> {implied})))"
    agreed = "filter(votes, (vote, at) -> vote = get(votes, at + 1) AND NOT vote <=> get(votes, at - 1))"

    split = project_once(docs.select("doc_id", "text"), "doc_id", words=_FILE_WORDS)
    voted = project_once(split, "doc_id", "words", votes=f"sort_array({votes})")
    verified = project_once(
        voted,
        "doc_id",
        n_words="bigint(size(words))",
        found=_verify_candidates(agreed, templates, idf, min_score),
    )
    # Inserted or missing words make one statement agree on several nearby starts.
    echo = "get(found, at - 1).template = hit.template AND hit.start - get(found, at - 1).start <= hit.slack"
    distinct = f"filter(found, (hit, at) -> hit.exact OR ({echo}) IS NOT TRUE)"
    reported = "struct(hit.template, hit.label, greatest(hit.start, 0) AS start, hit.score, hit.exact)"
    return project(
        verified,
        "doc_id",
        "n_words",
        matches=f"transform({distinct}, hit -> {reported})",
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _compute_idf(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Smoothed IDF of the templates' words over all documents. The empty word counts the documents."""
    held = f"array_append(array_distinct(filter({_FILE_WORDS}, word -> {is_in('word', vocabulary)})), '')"
    holders = dict(
        aggregate(
            project(docs.select("text"), word=f"explode({held})"),
            "word",
            texts="count(*)",
        ).collect()
    )
    return {
        word: 1 + math.log((1 + holders.get("", 0)) / (1 + holders.get(word, 0)))
        for word in vocabulary
    }


def _build_postings(
    wordings: list[list[str]], idf: dict[str, float]
) -> dict[str, list[str]]:
    """For each indexed word, SQL structs of a template and the word's place in it."""
    postings = defaultdict(list)
    for template, words in enumerate(wordings):
        rarest_first = sorted(range(len(words)), key=lambda place: -idf[words[place]])
        for place in rarest_first[: max(2, math.ceil(INDEXED_SHARE * len(words)))]:
            postings[words[place]].append(
                f"named_struct('template', {template}, 'place', {place})"
            )
    return postings


def _verify_candidates(
    candidates: str,
    templates: Sequence[Template],
    idf: dict[str, float],
    min_score: float,
) -> str:
    """SQL for the candidates whose surroundings hold the key phrases and enough weight."""
    catalog = (
        f"array({', '.join(_template_struct(template, idf) for template in templates)})"
    )
    described = f"transform({candidates}, vote -> struct(vote.template, vote.start, {catalog}[vote.template] AS form))"
    first = "greatest(hit.start - hit.form.slack, 0)"
    nearby = f"slice(words, {first} + 1, hit.start + size(hit.form.words) + hit.form.slack - {first})"
    placed = f"transform({described}, hit -> struct(hit.template, hit.start, hit.form, {nearby} AS nearby))"
    has_phrases = "forall(hit.form.phrases, phrase -> contains(' ' || array_join(hit.nearby, ' ') || ' ', phrase))"
    weight_there = "if(array_contains(hit.nearby, share.word), share.weight, 0D)"
    scored = f"""struct(
        hit.template, hit.form.label, hit.start, hit.form.slack,
        round(aggregate(hit.form.shares, 0D, (total, share) -> total + {weight_there}), 6) AS score,
        hit.start >= 0 AND slice(words, greatest(hit.start, 0) + 1, size(hit.form.words)) = hit.form.words AS exact
    )"""
    phrased = f"filter({placed}, hit -> {has_phrases})"
    return f"filter(transform({phrased}, hit -> {scored}), hit -> hit.score >= {min_score})"


def _template_struct(template: Template, idf: dict[str, float]) -> str:
    """A template as a SQL struct: its words, its key phrases between spaces, and each word's share of its weight."""
    words = _tokenize(template.wording)
    phrases = [
        f" {' '.join(_tokenize(phrase))} "
        for phrase in template.key_phrases or (template.wording,)
    ]
    weights = {word: idf[word] for word in words}
    shares = ", ".join(
        f"named_struct('word', {literal(word)}, 'weight', {literal(weight / sum(weights.values()))})"
        for word, weight in weights.items()
    )
    return (
        f"named_struct('label', {literal(template.label)}, 'words', array({literals(words)}), "
        f"'phrases', array({literals(phrases)}), 'shares', array({shares}), 'slack', {int(SLACK_SHARE * len(words))})"
    )
