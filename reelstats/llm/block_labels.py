"""A small recurrent network that tells a page's main text from what surrounds it.

Two LSTMs read the sequence of a page's blocks, one from the top and one from
the bottom, so each block is judged with the whole page in view. A block comes
as a vector: its elements and their class words, hashed; its words, hashed;
and a few shares and lengths. Everything is numpy, forward and backward.

The network learns from made-up pages: menus, notices, adverts, articles,
sidebars, forms, comments and footers under many common names, in random
order and number, where each block's label is known as the page is made.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np

from reelstats.llm.page_blocks import Block, blocks

PATH_SLOTS = 512
WORD_SLOTS = 64
UNITS = 16
ROUNDS = 150
PAGES_PER_ROUND = 16

_MAIN = "article main div:content div:post div:entry-content div:story section:article-body div:main-text div:body-text"
_AROUND = {
    "top": "header div:header div:masthead div:banner div:topbar",
    "menu": "nav div:menu ul:navigation div:navbar div:breadcrumb ul:tabs",
    "side": "aside div:sidebar div:widget div:related section:recommended div:trending div:toc",
    "notice": "div:notice div:cookie div:consent div:alert div:popup section:newsletter div:subscribe div:paywall",
    "advert": "div:ad div:ads div:advert div:advertisement div:sponsored section:promo div:banner-ad",
    "share": "div:share div:social div:tags div:author-bio div:byline ul:share-buttons",
    "form": "form div:login-form form:search form:contact form:signup",
    "comments": "section:comments div:comments div:comment-list ol:replies div:discussion div:disqus-thread",
    "bottom": "footer div:footer div:copyright div:site-info div:legal",
}
_LABEL = "\x01"  # stands before main text on made-up pages


def _words(rng: random.Random, least: int, most: int) -> str:
    text = ["".join(rng.choices("aeioubcdfghklmnprstvwyzéäñ", k=rng.randint(1, 9))) + rng.choice(["", "", "", "", ",", "."])
            for _ in range(rng.randint(least, most))]
    return " ".join(text).capitalize() + rng.choice([".", ".", "", "!"])


def _element(rng: random.Random, names: str, inside: str) -> str:
    tag, _, name = rng.choice(names.split()).partition(":")
    given = f' {rng.choice(["class", "class", "id"])}="{name}"' if name else ""
    return f"<{tag}{given}>{inside}</{tag}>"


def _around(rng: random.Random, kind: str) -> str:
    if kind == "menu" or kind in ("side", "share", "bottom", "top") and rng.random() < 0.5:
        inside = "<ul>" + "".join(f'<li><a href="/">{_words(rng, 1, 4)}</a></li>' for _ in range(rng.randint(1, 9))) + "</ul>"
    elif kind == "comments":
        inside = "".join(rng.choice(["<p>{}</p>", "<div class=comment><p>{}</p></div>", "<li>{}</li>"]).format(
            _words(rng, 2, 60)) for _ in range(rng.randint(1, 6)))
    else:
        inside = "".join(rng.choice(["{}", "<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>", "<label>{}</label>"]).format(
            _words(rng, 1, 25)) for _ in range(rng.randint(1, 3)))
    if kind == "bottom" and rng.random() < 0.6:
        inside += f"<p>&copy; {_words(rng, 1, 12)}</p>"
    return _element(rng, _AROUND[kind], inside)


def made_up_page(rng: random.Random) -> str:
    """A page in which main text, and only that, begins with the label character in each block."""
    some = lambda kinds, chance: "".join(_around(rng, k) for k in kinds if rng.random() < chance)
    inner = [f"<{tag}>{_LABEL}{_words(rng, *size)}</{tag}>" for tag, size in
             [("h1", (1, 14))] * (rng.random() < 0.8) + [("p", (1, 25)), *rng.choices(
                 [("p", (1, 90)), ("p", (20, 120)), ("h2", (1, 8)), ("li", (1, 20)), ("blockquote", (3, 40)),
                  ("td", (1, 9)), ("pre", (3, 30)), ("div", (5, 80))], (9, 9, 2, 2, 1, 1, 1, 1), k=rng.randint(0, 14))]]
    for kind in ("advert", "share", "notice", "form", "side", "comments"):
        if rng.random() < 0.12:
            inner.insert(len(inner) if kind == "comments" else rng.randint(1, len(inner)), _around(rng, kind))
    before = some(rng.sample(["top", "menu", "notice", "advert", "form", "side"], 6), 0.4)
    after = some(rng.sample(["side", "share", "comments", "advert", "form", "notice"], 6), 0.3) + some(["bottom"], 0.8)
    main = _element(rng, _MAIN, "".join(inner)) if rng.random() < 0.9 else "".join(inner)
    page = before + main + after
    if rng.random() < 0.3:
        page = _element(rng, "div:page div:wrapper div:container div:site", page)
    return f"<html><body>{page}</body></html>"


class _Slots(dict):
    """The slot of each name, remembered up to a fixed number of names."""

    def __init__(self, kind: str, slots: int):
        super().__init__()
        self.kind, self.slots = kind, slots

    def __missing__(self, name: str) -> int:
        if len(self) > 200_000:
            self.clear()
        slot = self[name] = crc32(f"{self.kind} {name}".encode()) % self.slots
        return slot


_path, _leaf, _word = _Slots("path", PATH_SLOTS), _Slots("leaf", PATH_SLOTS), _Slots("word", WORD_SLOTS)


def vectors(page: list[Block]) -> np.ndarray:
    """One row for each block."""
    out = np.zeros((len(page), PATH_SLOTS + WORD_SLOTS + 6), np.float32)
    for i, (row, block) in enumerate(zip(out, page, strict=True)):
        row[[*map(_path.__getitem__, block.path), _leaf[block.leaf]]] = 1
        words = block.text.split()
        row[PATH_SLOTS:-6] = np.bincount([*map(_word.__getitem__, words)], minlength=WORD_SLOTS) / len(words)
        row[-6:] = (np.log1p(len(words)) / 4, block.link_chars / len(block.text), block.text[-1] in ".!?",
                    i / len(page), 1 / (1 + i), 1 / (len(page) - i))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(inputs: np.ndarray, again: np.ndarray) -> tuple[np.ndarray, list]:
    """Run one LSTM over ``inputs`` (time, page, 4 * units); also what the way back needs."""
    steps, pages, width = inputs.shape
    units = width // 4
    state, memory = np.zeros((2, pages, units), inputs.dtype)
    out, kept = np.empty((steps, pages, units), inputs.dtype), []
    for t in range(steps):
        sums = inputs[t] + state @ again
        gates, new = _sigmoid(sums[:, units:]), np.tanh(sums[:, :units])
        take, keep, show = gates[:, :units], gates[:, units:2 * units], gates[:, 2 * units:]
        before, memory = memory, keep * memory + take * new
        shown = np.tanh(memory)
        kept.append((state, before, new, take, keep, show, shown))
        state = out[t] = show * shown
    return out, kept


def _read_back(errors: np.ndarray, kept: list, again: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Errors of an LSTM's outputs to those of its inputs and of ``again``."""
    steps, pages, units = errors.shape
    sums, change = np.empty((steps, pages, 4 * units), errors.dtype), np.zeros_like(again)
    state, memory = np.zeros((2, pages, units), errors.dtype)
    for t in reversed(range(steps)):
        last, before, new, take, keep, show, shown = kept[t]
        state = state + errors[t]
        memory = memory + state * show * (1 - shown**2)
        sums[t] = np.hstack([memory * take * (1 - new**2), memory * new * take * (1 - take),
                             memory * before * keep * (1 - keep), state * shown * show * (1 - show)])
        change += last.T @ sums[t]
        state, memory = sums[t] @ again.T, memory * keep
    return sums, change


@dataclass
class Labeller:
    """Weights by name: for each direction those of the inputs, of the last state and a constant; then the output's."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int) -> Labeller:
        rng, size = np.random.default_rng(seed), PATH_SLOTS + WORD_SLOTS + 6
        weights = {}
        for way in ("down", "up"):
            weights |= {f"{way} in": rng.normal(size=(size, 4 * UNITS)) * 0.1,
                        f"{way} again": rng.normal(size=(UNITS, 4 * UNITS)) * 0.2, f"{way} constant": np.zeros(4 * UNITS)}
        weights |= {"out": rng.normal(size=2 * UNITS) * 0.2, "out constant": np.zeros(1)}
        return cls({name: w.astype(np.float32) for name, w in weights.items()})

    def _forward(self, pages: list[np.ndarray]) -> tuple:
        w, sizes = self.weights, np.array([len(p) for p in pages])
        steps = np.arange(max(sizes))[:, None]
        there = steps < sizes
        # Where a page's blocks lie in ``rows``, from the top and from the bottom; what lies beyond a page reads nothing.
        rows, first = np.vstack(pages), np.cumsum(sizes) - sizes
        places = {"down": np.where(there, first + steps, 0), "up": np.where(there, first + sizes - 1 - steps, 0)}
        ways, outputs = {}, []
        for way, at in places.items():
            inputs = (rows @ w[f"{way} in"] + w[f"{way} constant"])[at] * there[:, :, None]
            states, kept = _read(inputs, w[f"{way} again"])
            by_row = np.empty((len(rows), UNITS), np.float32)
            by_row[at[there]] = states[there]
            ways[way] = (at, kept)
            outputs.append(by_row)
        both = np.hstack(outputs)
        return _sigmoid(both @ w["out"] + w["out constant"]), both, rows, there, ways

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, the probability that each block is main text."""
        found = self._forward(pages)[0]
        return np.split(found, np.cumsum([len(p) for p in pages])[:-1])

    def changes(self, pages: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean log loss changes with each weight."""
        w = self.weights
        scores, both, rows, there, ways = self._forward(pages)
        error = ((scores - labels) / len(labels)).astype(np.float32)
        out = {"out": both.T @ error, "out constant": error.sum(keepdims=True)}
        for k, (way, (at, kept)) in enumerate(ways.items()):
            errors = np.zeros((*there.shape, UNITS), np.float32)
            errors[there] = (error[:, None] * w["out"][k * UNITS:(k + 1) * UNITS])[at[there]]
            sums, out[f"{way} again"] = _read_back(errors, kept, w[f"{way} again"])
            by_row = np.zeros((len(rows), 4 * UNITS), np.float32)
            by_row[at[there]] = sums[there]
            out[f"{way} in"], out[f"{way} constant"] = rows.T @ by_row, by_row.sum(axis=0)
        return out


def labelled(rng: random.Random) -> tuple[np.ndarray, list[bool]]:
    """The vectors and labels of one made-up page."""
    page = blocks(made_up_page(rng))
    return vectors([b._replace(text=b.text.replace(_LABEL, "") or "-") for b in page]), [_LABEL in b.text for b in page]


@lru_cache(1)
def learnt(seed: int = 7, rounds: int = ROUNDS) -> Labeller:
    """The network after ``rounds`` of learning (Adam); the same seed gives the same network."""
    rng, model = random.Random(seed), Labeller.fresh(seed)
    mean, square = ({name: np.zeros_like(w) for name, w in model.weights.items()} for _ in range(2))
    for n in range(1, rounds + 1):
        pages, labels = zip(*[labelled(rng) for _ in range(PAGES_PER_ROUND)], strict=True)
        rate = 0.02 * (1 - n / (rounds + 1))
        for name, g in model.changes(list(pages), np.concatenate(labels)).items():
            mean[name] += 0.1 * (g - mean[name])
            square[name] += 0.01 * (g * g - square[name])
            model.weights[name] -= rate * (mean[name] / (1 - 0.9**n)) / (np.sqrt(square[name] / (1 - 0.99**n)) + 1e-6)
    return model
