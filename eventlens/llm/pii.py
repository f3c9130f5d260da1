"""Find personal data by letting simple labelers vote.

Patterns propose candidates: addresses, numbers, keys.  Four labelers then vote on each
one, for, against or not at all: its exact form, its typical shape, a gazetteer of words
in front of it, and the characters around it.  Expectation-maximisation over the counts of
vote patterns estimates how reliable each labeler is for each kind, without labelled text.
Its probabilities train a logistic regression, which makes the final choice.  Candidates
of a valid form always stay.  Everything runs on Spark's own expressions.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.sources.storage import ensure_checkpoint_dir, job_dir

#: Numbers with fewer digits than this are no candidates for a card.
FEWEST_DIGITS = 12
#: Kind and candidate pattern.  Possessive repeats and the looks behind keep the search linear:
#: a run of characters is tried from its start, or from where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": rf"[0-9](?:[ -]?[0-9]){{{FEWEST_DIGITS - 1},}}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_@.-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+(?![@.])",
}
#: A text without this can't hold a candidate of the kind.
NEEDS = {"email": "@", "phone": "+"}
#: The exact form of each kind, and its usual shape, as conditions on the match ``m``.
FORMS = {
    "email": "true",
    "ip": r"forall(split(m, '\\.'), p -> length(ltrim('0', p)) <= 3 and cast('0' || ltrim('0', p) as int) <= 255)",
    "card": "length(replace(replace(m, ' '), '-')) between 16 and 19 and luhn_check(replace(replace(m, ' '), '-'))",
    "phone": "length(regexp_replace(m, '[^0-9]', '')) between 8 and 15",
    "secret": "false",
}
SHAPES = {
    "email": r"m rlike '[.][A-Za-z]{2,}$'",
    "ip": r"not m rlike '(^|[.])0[0-9]'",
    "card": "length(replace(replace(m, ' '), '-')) = 16",
    "phone": "length(regexp_replace(m, '[^0-9]', '')) between 10 and 13",
    "secret": "m rlike '^([0-9a-f]{16,}|[0-9A-F]{16,}|.*[0-9].*[a-z].*[0-9].*[A-Z].*[0-9].*)$'",
}
CUES = "token|secret|password|passwd|pwd|key|mail|phone|tel|mobile|call|card|visa|account|ip|host|address"
COUNTER_CUES = "version|isbn|issn|doi|commit|sha|md5|figure|table|page|section"
VOTES = ("form", "shape", "cue", "edge")
#: The kinds in the order in which they are masked: those that can hold another kind come first.
MASKED = ("email", "phone", "secret", "ip", "card")
#: Matches whose places are added up together.
_BLOCK = 128


#: A candidate ``m``, what is ``near`` it, and the labelers' votes.
_CANDIDATE = """named_struct('kind', '{kind}', 'start', near.at, 'end', near.at + length(m), 'valid', {form},
    'form', if({form}, 1, {no}), 'shape', if({shape}, 1, -1),
    'cue', case when near.before rlike '(?i)({cues})[^a-z]*$' then 1 when near.before rlike '(?i)({counter_cues})[^a-z]*$' then -1 else 0 end,
    'edge', if(near.before rlike '[A-Za-z0-9_/=.-]$' or near.after rlike '[A-Za-z0-9_/=]', -1, 1))"""
#: The place of every match from the lengths of the matches and the gaps before them.  Each step of
#: a running sum copies the sums so far, so they are made for blocks, and then within each block.
_BLOCKS = f"transform(sequence(0, (size(x) - 1) div {_BLOCK}), block -> slice(x, block * {_BLOCK} + 1, {_BLOCK}))"
_PLACES = f"""transform(array(zip_with(m, slice(gaps, 1, size(m)), (m, gap) -> named_struct('gap', length(gap), 'own', length(m)))), x ->
    flatten(zip_with({_BLOCKS}, aggregate({_BLOCKS}, array(0), (starts, block) ->
            array_append(starts, element_at(starts, -1) + aggregate(block, 0, (sum, x) -> sum + x.gap + x.own))),
        (block, start) -> aggregate(coalesce(block, array()), named_struct('next', start, 'places', cast(array() as array<int>)),
            (sum, x) -> named_struct('next', sum.next + x.gap + x.own, 'places', array_append(sum.places, sum.next + x.gap)),
            sum -> sum.places))))[0]"""
#: The 24 characters before a match and the one behind it, from the gaps and matches next to it.
_BEFORE = "zip_with(slice(concat(array(''), m), 1, size(m)), slice(gaps, 1, size(m)), (last, gap) -> right(right(last, 24) || right(gap, 24), 24))"
_AFTER = "zip_with(slice(gaps, 2, size(m)), slice(concat(slice(m, 2, size(m)), array('')), 1, size(m)), (gap, next) -> left(if(gap = '', next, gap), 1))"


def _find(docs: DataFrame, kind: str) -> DataFrame:
    """``docs`` with the candidates of a kind as ``found``, their texts as ``m`` and the ``gaps`` around them."""
    pattern = PATTERNS[kind].replace("\\", "\\\\")
    may = f"instr(text, '{NEEDS[kind]}') > 0" if kind in NEEDS else "text rlike '[0-9]'"
    around = f"zip_with({_BEFORE}, {_AFTER}, (before, after) -> named_struct('before', before, 'after', after))"
    near = f"zip_with({_PLACES}, {around}, (at, x) -> named_struct('at', at, 'before', x.before, 'after', x.after))"
    candidate = _CANDIDATE.format(
        kind=kind, form=FORMS[kind], no=0 if kind == "secret" else -1, shape=SHAPES[kind], cues=CUES, counter_cues=COUNTER_CUES
    )
    return (
        docs.withColumn("m", F.expr(f"if({may}, regexp_extract_all(text, '{pattern}', 0), cast(array() as array<string>))"))
        .withColumn("gaps", F.expr(f"if(size(m) > 0, split(text, '{pattern}', -1), array(text))"))
        .withColumn("found", F.expr(f"zip_with(m, {near}, (m, near) -> {candidate})"))
    )


def candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``found``: every candidate with its place and votes, by kind and place.

    Places are characters from zero, ends exclusive.  A NULL text counts as empty.  Numbers of
    less than ``FEWEST_DIGITS`` digits are no candidates for a card.  The time grows with the
    length of a text, and a little faster with its candidates.
    """
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    for kind in PATTERNS:
        docs = _find(docs, kind).withColumnRenamed("found", f"found_{kind}").drop("m", "gaps")
    kinds = [f"found_{kind}" for kind in PATTERNS]
    return docs.withColumn("found", F.concat(*kinds)).drop(*kinds)


def _reliabilities(patterns: list, rounds: int = 50) -> dict[str, tuple[float, dict]]:
    """Per kind, the log odds that a candidate is personal: a prior and one term per vote."""
    out = {}
    for kind in PATTERNS:
        rows = [(r, r["count"]) for r in patterns if r.kind == kind]
        belief = [1 / (1 + math.exp(-sum(r[v] for v in VOTES))) for r, _ in rows]
        odds: dict = {}
        prior = 0.0
        for _ in range(rounds if rows else 0):
            yes = sum(b * n for b, (_, n) in zip(belief, rows))
            no = sum(n for _, n in rows) - yes
            prior = math.log((yes + 1) / (no + 1))
            for v in VOTES:
                for vote in (-1, 0, 1):
                    a = sum(b * n for b, (r, n) in zip(belief, rows) if r[v] == vote)
                    b = sum((1 - b) * n for b, (r, n) in zip(belief, rows) if r[v] == vote)
                    odds[v, vote] = math.log((a + 1) / (yes + 3)) - math.log((b + 1) / (no + 3))
            belief = [1 / (1 + math.exp(-max(-30, min(30, prior + sum(odds[v, r[v]] for v in VOTES))))) for r, _ in rows]
        out[kind] = prior, odds
    return out


def train(found: DataFrame) -> str:
    """Learn from all candidates in ``found``; returns the condition on a candidate ``c`` to keep it.

    Only the counts of vote patterns leave the cluster: at most 5 kinds x 54 patterns.
    """
    patterns = found.select(F.inline("found")).groupBy("kind", *VOTES).count().checkpoint()
    odds = _reliabilities(patterns.collect())
    if patterns.isEmpty():
        return "c.valid"
    logit = " ".join(
        f"when '{kind}' then {prior:.6f}D + " + " + ".join(f"case {v} when -1 then {o[v, -1]:.6f}D when 0 then {o[v, 0]:.6f}D else {o[v, 1]:.6f}D end" for v in VOTES)
        for kind, (prior, o) in odds.items() if o
    )
    kinds = list(PATTERNS)[1:]
    soft = patterns.withColumn("p", F.expr(f"1 / (1 + exp(-(case kind {logit} end)))")).select(
        *(F.col(v).cast("double") for v in VOTES), *(F.expr(f"double(kind = '{k}')").alias(k) for k in kinds),
        F.expr("inline(array(struct(1.0D as label, p * count as weight), struct(0.0D as label, (1 - p) * count as weight)))"),
    )
    features = VectorAssembler(inputCols=[*VOTES, *kinds], outputCol="features")
    model = LogisticRegression(weightCol="weight", regParam=0.001).fit(features.transform(soft.where("weight > 0")))
    terms = [f"{float(w)!r}D * c.{v}" for v, w in zip(VOTES, model.coefficients)]
    terms += [f"{float(w)!r}D * int(c.kind = '{k}')" for k, w in zip(kinds, list(model.coefficients)[len(VOTES):])]
    return f"c.valid or {float(model.intercept)!r}D + {' + '.join(terms)} > 0"


def _written(found: DataFrame) -> DataFrame:
    """Candidates as a table in the shared folder, so that they are searched for only once."""
    path = job_dir(found.sparkSession, "personal-data")
    found.write.parquet(path)
    return found.sparkSession.read.parquet(path)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, valid, votes) for every row of ``docs``.

    Empty and NULL texts have no spans; rows are judged one by one, repeated or not, and
    columns besides ``doc_id`` and ``text`` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = _written(candidates(docs.select("doc_id", "text")).select("doc_id", "found"))
    return found.select("doc_id", F.expr(f"filter(found, c -> {train(found)})").alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``[EMAIL]`` and the like.

    The kinds are masked one after another, so of overlapping finds the first in ``MASKED`` counts.
    Texts without any, NULL ones included, and all other columns are unchanged.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keep = train(_written(candidates(docs.select("text")).select("found")))
    masked = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    for kind in MASKED:
        own = f"zip_with(m, found, (m, c) -> if({keep}, '[{kind.upper()}]', m))"
        text = f"if(size(m) > 0, array_join(zip_with(gaps, {own}, (gap, own) -> gap || coalesce(own, '')), ''), text)"
        masked = _find(masked, kind).select("row", F.expr(text).alias("text"))
    text = F.when(F.col("row.text").isNotNull(), F.col("text"))
    return masked.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
