"""Find secrets in texts: exact rules, and a character network for keys that no rule describes.

One pass over the texts keeps what the rules find and every other candidate with its context. The
network learns from a bounded sample of the rules' findings, drawn keys and drawn harmless names, and
then judges all candidates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewyard.llm import arrow_text
from reviewyard.llm.character_network import WINDOW, Network
from reviewyard.llm.stored import Workspace

KINDS = ["assign", "access", "hex", "key"]  # the last is the network's
TRAINING_FINDINGS = 3000
RECALL = 0.95
CONTEXT = WINDOW // 4

_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_CUES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = np.isin(np.arange(256), [ord(x) for x in "0123456789abcdef"])
_DIGIT = np.isin(np.arange(256), [ord(x) for x in "0123456789"])
_KEY = np.isin(np.arange(256), [ord(x) for x in "+/_=-"]) | _DIGIT
_KEY[[*range(65, 91), *range(97, 123)]] = True
_SMALL, _CAPITAL = (np.isin(np.arange(256), np.arange(x, x + 26)) for x in (97, 65))
_LEAST = {"assign": 12, "access": 18, "hex": 16, "key": 16}

Span = tuple[int, int, int]  # kind, start, end


def _cued(text: str) -> list[Span]:
    found = []
    lower = text.lower()
    if any(x in lower for x in _CUES):
        found += [(0, m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _LEAST["assign"]]
    if "AKIA" in text:
        found += [(1, m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= _LEAST["access"]]
    return found


def find_spans(texts: pa.Array) -> tuple[list[list[Span]], list[list[Span]]]:
    """The rules' spans of each text, and other runs of key characters that may be keys.

    These have letters and digits, or a capital right after a small letter.
    """
    data, offsets = arrow_text.flat(texts)
    point = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
    plain = texts.fill_null("").to_pylist()
    base = [_cued(x) for x in plain]
    others: list[list[Span]] = [[] for _ in plain]
    for kind, allowed, target in ((2, _HEX, base), (3, _KEY, others)):
        starts, ends, owner = arrow_text.runs(allowed[data], offsets)
        fits = ends - starts >= _LEAST[KINDS[kind]]
        if kind == 3:
            digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
            count = digits[ends] - digits[starts]
            turns = np.concatenate([[0], np.cumsum(_SMALL[data[:-1]] & _CAPITAL[data[1:]])])
            fits &= (count > 0) & (count < ends - starts) | (turns[ends - 1] > turns[starts])
        first = point[offsets[owner[fits]]]
        for i, start, end in zip(owner[fits].tolist(), (point[starts[fits]] - first).tolist(),
                                 (point[ends[fits]] - first).tolist(), strict=True):
            target[i].append((kind, start, end))
    for i, spans in enumerate(others):
        if spans:
            others[i] = [x for x in spans if all(x[2] <= y[1] or x[1] >= y[2] for y in base[i])]
    return [sorted(x, key=lambda s: (s[1], s[0])) for x in base], others


_SPAN = "struct<kind:int,start:long,end:long>"
_FOUND = f"doc_id long, base array<{_SPAN}>, others array<{_SPAN}>, windows array<array<string>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans, and for each of them (the rules' first) the text before, within and after it.

    What the rules found is only learned from, so its beginning is enough.
    """
    for batch in arrow_text.slices(batches, "text"):
        texts = batch.column("text")
        base, others = find_spans(texts)
        windows: list[list[list[str]]] = []
        for i, spans in enumerate(zip(base, others, strict=True)):
            text = (texts[i].as_py() or "") if spans[0] or spans[1] else ""
            windows.append([[text[max(0, start - CONTEXT):start], text[start:end if kind == 3 else min(end, start + WINDOW)],
                             text[end:end + WINDOW]] for kind, start, end in spans[0] + spans[1]])
        as_rows = lambda lists: pa.array([[dict(zip(("kind", "start", "end"), x, strict=True)) for x in y] for y in lists], _SPAN_TYPE)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), as_rows(base), as_rows(others), pa.array(windows, pa.list_(pa.list_(pa.string())))],
            names=["doc_id", "base", "others", "windows"])


_ALPHABETS = [list(x) for x in (
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")]
_WORDS = """about account archive article build center chapter city company content data default document download element
event family file final game government group guide health history house image index information international item
journal language library light list local management market media message model music national network news number
office order page paper people photo picture policy present press product program project public question report
request research review school science section service session simple social source special sport start state story
street student summer system table team test thumb title travel update upload user version video water window world
arbeit bild deutschland geschichte gesellschaft seite strasse wissenschaft actualites developpement entreprise
histoire voyage ciudad educacion noticias trabajo""".split()


def _draw_key(rng: np.random.Generator) -> str:
    """Short keys are harder to tell, so there are more of them, and more without digits."""
    alphabet = _ALPHABETS[max(int(rng.integers(-1, len(_ALPHABETS))), 0)]
    return "".join(rng.choice(alphabet, int(rng.integers(16, rng.integers(17, 45)))))


def _draw_harmless(rng: np.random.Generator) -> str:
    """A path, file name, heading, identifier, date or row of signs."""
    some = [str(x) for x in rng.choice(_WORDS, int(rng.integers(2, 6)))]
    number = str(int(rng.integers(1, 10 ** int(rng.integers(1, 9)))))
    date = f"{rng.integers(1990, 2040)}-{rng.integers(1, 13):02}-{rng.integers(1, 29):02}"
    form = int(rng.integers(8))
    if form == 0:
        text = "/".join([*some[:2], date.replace("-", "/"), "-".join(some[2:])])
    elif form == 1:
        text = "".join(x.capitalize() for x in some) + number[:2] * int(rng.integers(2))
    elif form == 2:
        text = "_".join(some).upper() + "_" + number
    elif form == 3:
        text = date + "_" + number + "-" + "-".join(some[:2])
    elif form == 4:
        text = "-=_"[int(rng.integers(3))] * int(rng.integers(8, 30)) + number + "-" * int(rng.integers(8))
    elif form == 5:
        text = some[0] + "".join(x.capitalize() for x in some[1:]) + "/" + number
    else:
        text = "-_/"[int(rng.integers(3))].join([*some, number][:: int(rng.choice([1, -1]))])
    return text if len(text) >= _LEAST["key"] else text + "-" + "-".join(_WORDS[:3])


def train_network(findings: list[tuple[int, list[str]]]) -> Network:
    """Learn from findings (kind and window).

    Keys found by name or prefix, and hexadecimal ones with letters, are secrets; runs of digits are
    not. Nobody knows what the other candidates are, so they only lend their surroundings. As rules
    know few alphabets, further keys are drawn, and twice as many harmless names, and all are put
    into the surroundings at hand.
    """
    rng = np.random.default_rng(11)
    windows, labels = [], []
    for kind, (before, text, after) in findings:
        if kind != 3:
            windows.append((before, text, after))
            labels.append(kind in (0, 1) or not text.isdigit())
    contexts = [(x[0], x[2]) for _, x in findings] or [("the key is ", " and more")]
    for i in range(max(len(windows), 6000)):
        before, after = contexts[int(rng.integers(len(contexts)))]
        labels.append(i % 3 == 0)
        text = _draw_key(rng) if labels[-1] else _draw_harmless(rng)
        if i % 9 == 0:  # at the end of a path, of which a few characters are seen with the key
            path, seen = _draw_harmless(rng) + "/", int(rng.integers(1, 17))
            before, text = before + path[:-seen], (path[-seen:] + text)[:WINDOW // 2]
        windows.append((before, text, after))
    return Network.train(windows, np.array(labels, np.float32), RECALL)


def _judge(batches: Iterator[pa.RecordBatch], network: Network) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(start, 256) for whole in batches for start in range(0, whole.num_rows, 256)):
        rows = batch.select(["others", "windows"]).to_pylist()
        scores = network.scores([tuple(x) for row in rows if row["others"] for x in row["windows"][-len(row["others"]):]])
        at, added = 0, []
        for row in rows:
            added.append([x for x, score in zip(row["others"], scores[at:at + len(row["others"])], strict=True)
                          if score >= network.threshold])
            at += len(row["others"])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("base"), pa.array(added, _SPAN_TYPE)],
                                         names=["doc_id", "base", "added"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in every whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored, and a null text counts as empty.
    The rules' findings always stay: values assigned to a password, token or key (``assign``),
    access key ids (``access``) and long hexadecimal strings (``hex``). The network adds other
    long keys (``key``) that overlap none of them. It learns from at most ``TRAINING_FINDINGS``
    findings, the rules' before others and else chosen by a hash, and aims to find ``RECALL`` of the secrets.

    Returns ``doc_id`` and two arrays of spans (``kind`` as a place in ``KINDS``, ``start``, ``end``
    in code points, end exclusive): ``base`` and ``added``.
    """
    work = Workspace(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = work.keep(rows.mapInArrow(_find, _FOUND), "findings")
    spans = found.where("size(windows) > 0").select(
        "doc_id", F.explode(F.arrays_zip(F.concat("base", "others").alias("span"), F.col("windows").alias("window"))).alias("x"))
    chosen = (spans.select("doc_id", "x.span.kind", "x.span.start",
                           F.transform("x.window", lambda x: F.substring(x, 1, WINDOW)).alias("window"))
              .orderBy(F.col("kind") == 3, F.xxhash64("doc_id", "start"), "doc_id", "start", "kind").limit(TRAINING_FINDINGS).collect())
    network = train_network([(x["kind"], x["window"]) for x in chosen])
    return found.mapInArrow(partial(_judge, network=network), f"doc_id long, base array<{_SPAN}>, added array<{_SPAN}>")

