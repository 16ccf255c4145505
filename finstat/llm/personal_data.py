"""Personal data in texts: exact patterns, and a conditional random field for other forms.

Patterns find e-mail addresses, IPv4 addresses, payment cards and phone numbers as they are
usually written. A linear-chain conditional random field over word shapes adds what they miss,
such as phone numbers without a country code, shorter cards and IPv6 addresses. It is trained
on a small labelled table and decoded by Viterbi in numpy, many runs of words at once.

Only words with a digit or an ``@`` can be personal data, so the chain falls apart exactly into
runs of such words, each seen with the words around it; a text of any length costs little.

Spans are (kind, start, end) in characters, end exclusive. Spans of the patterns always stay;
one that the field adds never overlaps another. Defined results: NULL and empty texts have no
spans; repeated rows have the same spans; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finstat.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Made-up lines for training: {kind:words} marks personal data, all else is none.
LABELLED = """
call me on {phone:(017) 555-7713} before noon
phone {phone:(212) 555 0184} or write
you can reach her at {phone:555-0142} today
tel {phone:020 7946 0958} office
tel. {phone:030 901820 12} berlin
fax {phone:(030) 555-0199}
mobile {phone:07700 900 123} evenings
my number is {phone:415-555-0133} thanks
ring {phone:212.555.0147} and ask
phone: {phone:0151-555-0188}
telefon {phone:089/555-0121} bitte
contact {phone:(974) 555-3436} for details
card {card:3782 822463 10005} expires soon
paid with {card:378282246310005} yesterday
charge {card:3714-496353-98431} please
amex {card:371449635398431} on file
from {ip:2001:db8::1} to the gateway
host {ip:fe80::1ff:fe23:4567:890a} is down
logged in from {ip:2001:db8:85a3::8a2e:370:7334} twice
server {ip:2001:db8:0:1::20} answered
write to {email:jürgen.groß@müller.example} soon
mail {email:søren@example.dk} please
address {email:josé@correo.example} for orders
contact {email:anaïs.b@écoles.example} now
in 2013 the price rose by 12% to 1,250.50 dollars
on 2013-10-18 at 14:30 we met for 45 minutes
on 12/31/2012 sales were $1,234 and costs ($567)
version 3.1.4 of 2.0 came after 1.9.12
see pages 12-19 and table 4.2 in chapter 7
order 1234567890123456 was shipped in 3 boxes
invoice 4845168114407329 and 4916338506082832 are open
id 7536784127813050 token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8" end
key "908038b7daaf91e4c5d1f2a3b4c5d6e7f8091a2b" value
licensed under version 2.0 of the license
the score was 3-1 and then 21-19 in 2 sets
about 100,000 people in 1995-1998 and 2001/02
room 12b on the 3rd floor of no. 45
it costs 19.99 or 2 for 35 euros
5 of 10 and 7 of 12 in 1st place
follow @someone and @news24 there
twice 2x4 and 10mm by 250mm of steel
at 10 am or 8 pm until 11:45
quarter 4 of 2012 ended 12/31/2012
population 8,336,817 in 2010
isbn 978-3-16-148410-0 was printed in 2009
zip 10115 or 90210-1234 works
section 4.1.2 item 12.3
9999 0000 1111 are test codes
temperatures of -12 to 35 degrees
model a320-200 and b747 flew 12345 km
"""

MARKED = re.compile(r"\{(\w+):([^}]*)\}")
CANDIDATE = re.compile(r"[0-9@]")
TRAILING = ".,;:!?)]}'\"*#$%&|"
LEADING = "([{'\""
RUNS_AT_ONCE = 4096


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _local_start(text: str, least: int, at: int) -> int:
    """Start of the local part that ends at ``at``, not before ``least``."""
    width = 64
    while True:
        low = max(least, at - width)
        other = text[low:at].rstrip(LOCAL_PART)
        if other or low == least:
            return low + len(other)
        width *= 4


def _emails(text: str):
    """Leftmost matches of a local part, ``@`` and a domain with a dot, sought from each ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = _local_start(text, done, at)
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the patterns, by kind and start; matches of one kind never overlap."""
    found = [("email", *span) for span in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def word_features(word: str) -> list[str]:
    """Shape features of a candidate word: runs of digits by length, letters, and punctuation."""
    core = word.strip(TRAILING + LEADING)[:64]
    shape = re.sub(r"[0-9]+", lambda m: f"9{min(len(m[0]), 7)}", re.sub(r"[^\W\d_]+", "a", core))
    digits = re.sub(r"[^0-9]", "", core)
    features = ["shape=" + shape[:24], f"digits={min(len(digits), 20)}", f"open={word[:1] == '('}"]
    if "@" in core[1:-1]:
        features.append("at")
    if core.count(":") > 1 and re.fullmatch(r"[0-9A-Fa-f:]+", core):
        features.append("hex groups")
    if 13 <= len(digits) <= 15 and len(digits) == len(core.replace("-", "")) and luhn(digits):
        features.append("short card")
    return features


def around(word: str) -> str:
    """A neighbouring word as a feature: itself without punctuation, in lower case."""
    return word.strip(TRAILING + LEADING).lower()[:24]


class PersonalDataField:
    """A linear-chain conditional random field with labels O, B-kind and I-kind."""

    labels = ["O", *(f"{p}-{k}" for k in KINDS for p in "BI")]

    def __init__(self, lines: list[str], steps: int = 300, rate: float = 0.1, decay: float = 1e-3):
        runs = [run for line in lines for run in self._read(line)]
        names = sorted({f for features, _ in runs for word in features for f in word})
        self.index = {name: i for i, name in enumerate(names)}
        self.emit = np.zeros((len(names) + 1, len(self.labels)))
        self.move = np.zeros((len(self.labels), len(self.labels)))
        first = np.array([label[0] == "I" for label in self.labels])
        follows = np.array([[b[0] != "I" or a[1:] == b[1:] and a != "O" for b in self.labels] for a in self.labels])
        self.start, self.barred = np.where(first, -1e4, 0.0), np.where(follows, 0.0, -1e4)
        self._train(runs, steps, rate, decay)

    @staticmethod
    def _read(line: str):
        words, labels = [], []
        for piece in re.split(r"(\{\w+:[^}]*\})", line):
            marked = MARKED.fullmatch(piece)
            for i, word in enumerate((marked[2] if marked else piece).split()):
                words.append(word)
                labels.append(f"{'I' if i else 'B'}-{marked[1]}" if marked else "O")
        at = 0
        while at < len(words):
            end = at
            while end < len(words) and CANDIDATE.search(words[end]):
                end += 1
            if end > at:
                yield (run_features(words[at:end], words[at - 1] if at else "", words[end] if end < len(words) else ""),
                       [PersonalDataField.labels.index(label) for label in labels[at:end]])
            at = end + 1

    def _scores(self, features: list[list[str]]) -> np.ndarray:
        return np.array([self.emit[[self.index.get(f, -1) for f in word]].sum(axis=0) for word in features])

    def _train(self, runs, steps: int, rate: float, decay: float) -> None:
        """Gradient ascent on the log-likelihood by forward-backward, with Adam steps."""
        first = {id(p): np.zeros_like(p) for p in (self.emit, self.move)}
        second = {id(p): np.zeros_like(p) for p in (self.emit, self.move)}
        ids = [[[self.index[f] for f in word] for word in features] for features, _ in runs]
        for step in range(1, steps + 1):
            slopes = {id(self.emit): -decay * self.emit, id(self.move): -decay * self.move}
            to_emit, to_move = slopes[id(self.emit)], slopes[id(self.move)]
            move = self.move + self.barred
            for words, (_, gold) in zip(ids, runs):
                scores = np.array([self.emit[word].sum(axis=0) for word in words])
                ahead, back = [scores[0] + self.start], [np.zeros(len(self.labels))]
                for row in scores[1:]:
                    ahead.append(row + np.logaddexp.reduce(ahead[-1][:, None] + move, axis=0))
                for row in scores[:0:-1]:
                    back.insert(0, np.logaddexp.reduce(move + row + back[0], axis=1))
                whole = np.logaddexp.reduce(ahead[-1])
                for i, word in enumerate(words):
                    expected = np.exp(ahead[i] + back[i] - whole)
                    expected[gold[i]] -= 1
                    to_emit[word] -= expected / len(runs)
                    if i:
                        pairs = np.exp(ahead[i - 1][:, None] + move + scores[i] + back[i] - whole)
                        pairs[gold[i - 1], gold[i]] -= 1
                        to_move -= pairs / len(runs)
            for p in (self.emit, self.move):
                a, b, slope = first[id(p)], second[id(p)], slopes[id(p)]
                a += 0.1 * (slope - a)
                b += 0.01 * (slope ** 2 - b)
                p += rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8)
        self.emit[-1] = 0

    def decode(self, runs: list[list[list[str]]]) -> list[list[str]]:
        """Best labels of each run by Viterbi, over all runs of a block at once."""
        out: list[list[str]] = [[]] * len(runs)
        move = self.move + self.barred
        order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
        for at in range(0, len(order), RUNS_AT_ONCE):
            block = order[at:at + RUNS_AT_ONCE]
            lengths = np.array([len(runs[i]) for i in block])
            scores = [self._scores(runs[i]) for i in block]
            best, back = np.array([s[0] for s in scores]) + self.start, []
            for t in range(1, lengths[0]):
                n = int((lengths > t).sum())
                ways = best[:n, :, None] + move
                back.append(ways.argmax(axis=1))
                best[:n] = ways.max(axis=1) + np.array([scores[i][t] for i in range(n)])
            for i, run in enumerate(block):
                path = [int(best[i].argmax())]
                for t in range(lengths[i] - 2, -1, -1):
                    path.append(int(back[t][i, path[-1]]))
                out[run] = [self.labels[k] for k in reversed(path)]
        return out


def run_features(words: list[str], before: str, after: str) -> list[list[str]]:
    """Features of a run of candidate words between two others."""
    features = [word_features(word) for word in words]
    features[0] = features[0] + ["before=" + around(before)]
    features[-1] = features[-1] + ["after=" + around(after)]
    return features


@lru_cache(maxsize=1)
def trained_field() -> PersonalDataField:
    return PersonalDataField([line for line in LABELLED.splitlines() if line])


def candidate_runs(text: str):
    """Runs of words with a digit or ``@``: their positions and the words around them."""
    end = 0
    runs: list[tuple[list[tuple[int, int]], int]] = []
    for m in CANDIDATE.finditer(text):
        if m.start() < end:
            continue
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        gap = text[end:start]
        end = m.end()
        while end < len(text) and not text[end].isspace():
            end += 1
        if runs and not gap.strip():
            runs[-1][0].append((start, end))
        else:
            runs.append(([(start, end)], start))
    for spans, start in runs:
        before = text[max(0, start - 40):start].split()
        after = text[spans[-1][1]:spans[-1][1] + 40].split()
        yield spans, before[-1] if before else "", after[0] if after else ""


def plausible(kind: str, words: str) -> bool:
    """Whether a span that the field adds can be of its kind at all."""
    digits = "".join(re.findall("[0-9]", words))
    return {"email": "@" in words[1:-1], "ip": words.count(":") > 1, "phone": 7 <= len(digits) <= 15,
            "card": 13 <= len(digits) <= 19 and luhn(digits)}[kind]


def find_spans(texts: list[str | None], field: PersonalDataField) -> list[list[tuple[str, int, int, bool]]]:
    """All spans of each text by kind and start; the last value says whether a pattern found it."""
    texts = [text or "" for text in texts]
    found = [[(*span, True) for span in pattern_spans(text)] for text in texts]
    runs, places = [], []
    for i, text in enumerate(texts):
        covered = [(a, b) for _, a, b, _ in found[i]]
        for spans, before, after in candidate_runs(text):
            if len(spans) == 1 and any(a <= spans[0][0] and spans[0][1] - 3 <= b for a, b in covered):
                continue
            runs.append(run_features([text[a:b] for a, b in spans], before, after))
            places.append((i, spans))
    for (i, spans), labels in zip(places, field.decode(runs)):
        text, at = texts[i], 0
        while at < len(labels):
            last = at
            if labels[at] != "O":
                while last + 1 < len(labels) and labels[last + 1] == "I" + labels[at][1:]:
                    last += 1
                a, b = spans[at][0], spans[last][1]
                a += len(text[a:b]) - len(text[a:b].lstrip("[{'\""))
                b = a + len(text[a:b].rstrip(TRAILING))
                kind = labels[at][2:]
                if plausible(kind, text[a:b]) and all(b <= c or d <= a for _, c, d, _ in found[i]):
                    found[i].append((kind, a, b, False))
            at = last + 1
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in found]


def tag_personal_data(docs: DataFrame, column: str = "spans") -> DataFrame:
    """``docs`` with the spans of its texts: kind, start, end and by_pattern."""
    shared = docs.sparkSession.sparkContext.broadcast(trained_field())

    @F.pandas_udf("array<struct<kind:string,start:long,end:long,by_pattern:boolean>>")
    def tag(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "by_pattern"), span)) for span in spans]
                          for spans in find_spans(texts.tolist(), shared.value)])

    return docs.withColumn(column, tag("text"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: how many spans of each kind the patterns find, a digest of
    these, and the list of all spans."""
    tagged = tag_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("spans", lambda s: s["by_pattern"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return tagged.select("doc_id", *[number(kind) for kind in KINDS],
                         F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
