"""Extract the main text of web pages with a recurrent labeller of text blocks.

A page is read as the sequence of its text blocks, each with the names on its tag path
(elements, classes, ids), its hashed words and a few statistics. A bidirectional LSTM reads
the whole sequence in both directions and decides for every block whether it belongs to the
article, so a short line between paragraphs and the same line in a menu come out differently.

The labeller is trained on pages whose own markup tells the article from the rest. They are
also laid out anew in many ways, with other names or none, and with menus, notices, forms
and comments around and inside the article, so that it relies on no single template.
"""

from __future__ import annotations

import functools
import html
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imprint.llm import words

MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"  # comments
    r"|<[!?][^>]*>?|</(?![a-zA-Z])[^>]*>?"  # declarations
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)>?""",
    re.DOTALL,
)
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"(?<![\w-])hidden(?![\w-])|display\s*:\s*none", re.IGNORECASE)

# Elements whose content is no text of the page, those without content, and those inside a line of text.
UNSHOWN = frozenset("script style title textarea iframe noembed noframes noscript template".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
# A start tag that ends an open element (one of the first names) unless one of the second lies between.
CELL = frozenset({"table", "td", "th", "caption", "button"})
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}), "option": ({"option"}, {"select"}),
}
# Deeper elements count as part of the one at this depth, as in browsers.
MOST_DEPTH = 512

PATH_BITS, WORD_BITS, WIDTH, HIDDEN_UNITS, STATISTICS = 10, 11, 12, 16, 9
BLOCK_BYTES = 2 << 20

# Markup by which training pages tell their article from the rest.
ARTICLE = frozenset({"article", "main"})
REST = frozenset(
    "nav header footer aside form menu dialog button select .nav .navigation .menu .header .footer .sidebar .ad .ads .advert "
    ".advertisement .sponsored .promo .cookie .cookies .notice .banner .comment .comments .related .share .social .breadcrumb "
    ".breadcrumbs .newsletter .subscribe .login .search .popup .modal .hidden".split())

# Layouts for further training pages: names on the path to an article and to each other part of a page.
ARTICLE_PATHS = ("article", "main", "main article", "div .content", "div .post .entry", "div .article .body", "div .main section",
                 "div .story", "section .text", "div", "div div", "table tr td", "div .page div .post")
OTHER_PATHS = {
    "menu": ("nav ul li", "div .menu ul li", "ul .nav li", "div .navigation", "div .breadcrumb", "header nav", "div .top .links"),
    "header": ("header", "div .header", "div .top .bar", "div .masthead", "header div .logo"),
    "footer": ("footer", "div .footer", "footer ul li", "div .bottom", "div .copyright"),
    "sidebar": ("aside", "div .sidebar", "div .side .widget", "aside ul li", "div .related", "section .more", "div .widget ul li"),
    "notice": ("div .cookie", "div .notice", "div .banner", "dialog", "div .popup", "div .consent .message", "div .hidden", "div .alert"),
    "advert": ("div .ad", "div .ads", "div .advertisement", "aside .sponsored", "div .promo", "div .ad .slot", "ins .adsbygoogle"),
    "form": ("form", "form label", "form button", "form div .field", "div .login form", "div .search form", "div .newsletter"),
    "comments": ("section .comments div .comment", "div .comments ol li", "div .comment .body", "div .replies", "article .comment",
                 "div .discussion div .reply", "ul .comments li"),
}
PHRASES = {
    "menu": "Home|News|About us|Contact|Products|Sport|Accueil|Startseite|Inicio|Über uns|Contacto|Archive|Blog|Shop|Skip to content",
    "header": "Welcome|My site|The daily page|Log in|Menu|Search|Subscribe",
    "footer": "© 2024 All rights reserved.|Privacy policy|Terms of use|Impressum|Mentions légales|Aviso legal|Powered by our team",
    "sidebar": "Related articles|Most read|Recent posts|Tags|Follow us|Popular now|You may also like|Categories|More stories",
    "notice": "We use cookies to improve this site.|Accept all|This page needs JavaScript.|Wir verwenden Cookies.|Nous utilisons des cookies.",
    "advert": "Advertisement|Sponsored|Buy now and save|Anzeige|Publicité|Special offer for you|Learn more",
    "form": "Name|E-mail|Password|Send|Search|Sign up for our newsletter|Your message|Submit",
    "comments": "Reply|Comments|3 days ago|Leave a comment|Great post, thanks!|I do not agree with this at all.|Report|anonymous wrote",
}


class Block(NamedTuple):
    """A run of text between the borders of block elements."""

    path: tuple[str, ...]
    text: str
    linked: float  # share of the text in links


@functools.lru_cache(maxsize=4096)
def names(tag: str, attributes: str) -> tuple[str, ...]:
    """An element's name and the words of its class, id and role, marked with a dot."""
    found = [w for value in NAMED.findall(attributes) for w in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower())]
    return (tag, *("." + w for w in found), *([".hidden"] if HIDDEN.search(attributes) else []))


def blocks(page: str) -> Iterator[Block]:
    """The text blocks of a page in order, character references decoded and white space closed up.

    Broken markup is read much as browsers do: missing end tags are supplied, stray ones ignored.
    Line breaks inside a block count as white space.
    """
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0

    def ended() -> Iterator[Block]:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            yield Block(stack[-1][1] if stack else (), text, min(1.0, linked / len(text)))
        pieces.clear()
        linked = 0

    def close(which, within=frozenset()) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in which:
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    while True:
        tag = MARKUP.search(page, at)
        piece = html.unescape(page[at : tag.start() if tag else None])
        pieces.append(piece)
        linked += len(piece) if in_link else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in INLINE:
            in_link = not tag[1] if name == "a" else in_link
            if name == "br":
                pieces.append(" ")
            continue
        if name in UNSHOWN:
            end = None if tag[1] else re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(page, at)
            at = at if tag[1] else end.start() if end else len(page)
            continue
        yield from ended()
        if tag[1]:
            close({name})
            continue
        close(*ENDS.get(name, ({"p"}, CELL)))
        if name not in EMPTY and len(stack) < MOST_DEPTH:
            above = stack[-1][1] if stack else ()
            stack.append((name, above + names(name, tag[3])))
    yield from ended()


class Pages(NamedTuple):
    """Features of all blocks of some pages, and each page's offset in them."""

    path_ids: np.ndarray
    path_ends: np.ndarray
    word_ids: np.ndarray
    word_ends: np.ndarray
    statistics: np.ndarray
    offsets: np.ndarray


def hashed(path: tuple[str, ...]) -> list[int]:
    """The names on a path, each once, and the last element with its parent as a pair."""
    elements = [n for n in path if n[0] != "."]
    found = {*path, ">".join(elements[-2:]), "last " + ("".join(elements[-1:]))}
    return sorted({zlib.crc32(n.encode()) & ((1 << PATH_BITS) - 1) for n in found})


def features(pages: list[list[Block]]) -> Pages:
    every = [b for page in pages for b in page]
    seen: dict[tuple[str, ...], list[int]] = {}
    paths = [seen.get(b.path) or seen.setdefault(b.path, hashed(b.path)) for b in every]
    data, offsets = words.text_bytes(pa.array([b.text for b in every], pa.large_string()))
    found = words.split_words(data, offsets, words.BY_PUNCTUATION)
    n_bytes, n_words = np.diff(offsets), np.diff(found.offsets)
    ends_sentence = np.array([b.text[-1] in ".!?:…\"»”" for b in every], float)
    place = np.concatenate([np.arange(len(p)) / max(1, len(p) - 1) for p in pages] or [np.zeros(0)])
    headed = np.array([any(re.fullmatch("h[1-6]", n) for n in b.path[-3:]) for b in every], float)
    return Pages(
        np.array([i for p in paths for i in p], np.int64), np.cumsum([0, *map(len, paths)]),
        (found.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), found.offsets.astype(np.int64),
        np.stack([np.log1p(n_bytes) / 8, np.log1p(n_words) / 6, np.array([b.linked for b in every], float), ends_sentence, place, headed,
                  n_words < 4, n_words > 20, np.ones(len(every))], 1).astype(np.float32).reshape(len(every), STATISTICS),
        np.cumsum([0, *map(len, pages)]))


def means(table: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mean of each block's rows of ``table``; zeros where it has none."""
    out = np.zeros((len(ends) - 1, table.shape[1]), np.float32)
    full = np.flatnonzero(np.diff(ends))
    if len(full):
        out[full] = np.add.reduceat(table[ids], ends[full], axis=0) / np.diff(ends)[full, None]
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def read(weights: dict, side: str, x: np.ndarray, real: np.ndarray):
    """One direction of the LSTM over (step, page, input). Past a page's end its state stays as it is."""
    steps, pages, h_units = len(x), x.shape[1], HIDDEN_UNITS
    h, c = np.zeros((2, pages, h_units), x.dtype)
    into = x @ weights["in" + side] + weights["bias" + side]
    out, kept = np.zeros((steps, pages, h_units), x.dtype), []
    for t in range(steps) if side == ">" else range(steps - 1, -1, -1):
        z = into[t] + h @ weights["own" + side]
        gates, new = sigmoid(z[:, : 3 * h_units]), np.tanh(z[:, 3 * h_units :])
        i, f, o = np.split(gates, 3, axis=1)
        cell = f * c + i * new
        squashed = np.tanh(cell)
        kept.append((t, h, c, i, f, o, new, squashed))
        h, c = np.where(real[t], o * squashed, h), np.where(real[t], cell, c)
        out[t] = h
    return out, kept


def unread(weights: dict, slopes: dict, side: str, x: np.ndarray, real: np.ndarray, kept: list, d_out: np.ndarray) -> np.ndarray:
    """Backward pass of :func:`read`: adds the weights' slopes, returns those of the input."""
    d_into = np.zeros((*x.shape[:2], 4 * HIDDEN_UNITS), x.dtype)
    dh = dc = np.zeros(d_out.shape[1:], x.dtype)
    for t, h, c, i, f, o, new, squashed in reversed(kept):
        dh = dh + d_out[t]
        inner = np.where(real[t], dh, 0)
        d_cell = np.where(real[t], dc, 0) + inner * o * (1 - squashed**2)
        dz = np.concatenate([d_cell * new * i * (1 - i), d_cell * c * f * (1 - f), inner * squashed * o * (1 - o), d_cell * i * (1 - new**2)], 1)
        slopes["own" + side] += h.T @ dz
        d_into[t] = dz
        dh = np.where(real[t], 0, dh) + dz @ weights["own" + side].T
        dc = np.where(real[t], d_cell * f, dc)
    flat = d_into.reshape(-1, d_into.shape[2])
    slopes["in" + side] += x.reshape(-1, x.shape[2]).T @ flat
    slopes["bias" + side] += flat.sum(0)
    return d_into @ weights["in" + side].T


def laid_out(batch: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(step, page) to block number, and where there is a block."""
    lengths = offsets[batch + 1] - offsets[batch]
    step = np.arange(lengths.max())[:, None]
    real = step < lengths
    return np.where(real, offsets[batch] + step, 0), real


def inputs(weights: dict, p: Pages) -> np.ndarray:
    return np.concatenate([means(weights["paths"], p.path_ids, p.path_ends), means(weights["words"], p.word_ids, p.word_ends), p.statistics], 1)


def scores(weights: dict, pages: list[list[Block]]) -> np.ndarray:
    """For every block of every page how likely it belongs to the article."""
    p = features(pages)
    x, out = inputs(weights, p), np.zeros(len(p.statistics))
    lengths = np.diff(p.offsets)
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    while len(order):
        # The longest pages first; a batch holds about as many cells as its longest page or 2 ** 14.
        batch, order = np.split(order[::-1], [max(1, (1 << 14) // int(lengths[order[-1]]))])
        order = order[::-1]
        at, real = laid_out(batch, p.offsets)
        both = np.concatenate([read(weights, side, x[at], real[..., None])[0] for side in "><"], 2)
        out[at[real]] = sigmoid((both @ weights["out"])[..., 0] + weights["out bias"])[real]
    return out


def by_markup(page: list[Block]) -> np.ndarray | None:
    """Which blocks the page's own markup puts in the article; None if it doesn't say."""
    inside = np.array([bool(ARTICLE & set(b.path)) for b in page], bool)
    # What stands inside the article may have a header of its own, such as the title.
    rest = np.array([bool(REST & set(b.path) - {"header"} if i else True) for b, i in zip(page, inside, strict=True)], bool)
    return inside & ~rest if inside.any() and not inside.all() else None


def new_layout(rng: np.random.Generator, article: list[Block], texts: list[str], others: dict[str, list[str]]) -> tuple[list[Block], list[bool]]:
    """An article in a layout of its own, with other parts before, after and now and then inside it."""
    pick = lambda options: options[int(rng.integers(len(options)))]
    plain = rng.random() < 0.2
    named = lambda path, bare: tuple(n for n in path.split() if n[0] != "." or not bare)
    frame = named(pick(ARTICLE_PATHS), plain)

    def part(kind: str, inside: bool = False) -> list[tuple[Block, bool]]:
        # Without any names only text of its own kind tells a part from the article.
        bare = plain and not inside and kind in ("menu", "header", "footer", "form")
        path = ("html", "body", *named(pick(OTHER_PATHS[kind]), bare))
        out = []
        for _ in range(int(rng.integers(1, 9 if kind in ("menu", "sidebar", "comments") else 4))):
            own = others[kind] if others[kind] and rng.random() < 0.5 else PHRASES[kind].split("|")
            text = pick(texts) if texts and kind in ("comments", "sidebar", "advert", "notice") and rng.random() < 0.5 else pick(own)
            tail = pick(("", "p", "h3")) if kind in ("comments", "sidebar") else ""
            out.append((Block((*path, *tail.split()), text, float(kind == "menu" or rng.random() < 0.3)), False))
        return out

    start = ("html", "body", *frame)
    kinds = [k for k in OTHER_PATHS if rng.random() < 0.6]
    page = [x for k in ("notice", "header", "menu", "advert", "sidebar") if k in kinds for x in part(k)]
    for i, b in enumerate(article):
        if i and rng.random() < 0.04:
            page += [(x._replace(path=(*start, *x.path[2:])), y) for x, y in part(pick(("advert", "notice", "sidebar", "form")), inside=True)]
        tail = tuple(n for n in b.path[-1:] if n in ("h1", "h2", "h3", "li", "td", "blockquote", "pre")) or ("p",)
        if tail == ("p",) and rng.random() < 0.08:
            listed = [s for s in re.split(r"(?<=[.!?]) ", b.text) if s]
            page += [(Block((*start, pick(("ul", "ol")), "li"), s, b.linked), True) for s in listed]
        elif rng.random() < 0.1:
            # Very short paragraphs and repeated lines are text as well.
            few = " ".join(b.text.split(" ")[: int(rng.integers(1, 6))])
            page += int(rng.integers(1, 9)) * [(Block(start + tail, few, b.linked), True)]
        else:
            page.append((Block(start + tail[-1:], b.text, b.linked), True))
    page += [x for k in ("comments", "sidebar", "form", "footer") if k in kinds and (k != "sidebar" or rng.random() < 0.5) for x in part(k)]
    return [b for b, _ in page], [y for _, y in page]


def fit(examples: list[tuple[list[Block], np.ndarray]], rounds: int = 12, seed: int = 1) -> dict[str, np.ndarray]:
    """Weights of the labeller from pages and their blocks' labels (Adam, 32 pages a step)."""
    rng = np.random.default_rng(seed)
    size = 2 * WIDTH + STATISTICS
    shapes = {"paths": (1 << PATH_BITS, WIDTH), "words": (1 << WORD_BITS, WIDTH), "out": (2 * HIDDEN_UNITS, 1), "out bias": (1,)}
    for side in "><":
        shapes |= {"in" + side: (size, 4 * HIDDEN_UNITS), "own" + side: (HIDDEN_UNITS, 4 * HIDDEN_UNITS), "bias" + side: (4 * HIDDEN_UNITS,)}
    weights = {k: (rng.normal(size=s) * ({"paths": 0.5, "words": 0.05}.get(k) or s[0] ** -0.5)).astype(np.float32) for k, s in shapes.items()}
    examples = [(page, y) for page, y in examples if page]
    if not examples:
        return weights
    p, labels = features([page for page, _ in examples]), np.concatenate([y for _, y in examples]).astype(np.float32)
    speed, spread, step = {k: 0 * w for k, w in weights.items()}, {k: 0 * w for k, w in weights.items()}, 0
    lengths = np.diff(p.offsets)
    for done in range(rounds):
        # Pages of like length share a batch.
        order = np.argsort(lengths * rng.uniform(0.8, 1.25, len(lengths)))
        parts = np.array_split(order, -(-len(order) // 32))
        for batch in (parts[i] for i in rng.permutation(len(parts))):
            slopes = {k: np.zeros_like(w) for k, w in weights.items()}
            own = np.concatenate([np.arange(p.offsets[i], p.offsets[i + 1]) for i in batch])
            x = inputs_of(weights, p, own)
            # Most blocks' words are hidden and words learn slowly, so that unknown ones don't decide alone.
            shown = rng.random((len(own), 1)) < 0.15
            x[:, WIDTH : 2 * WIDTH] *= shown
            number = np.zeros(len(labels), np.int64)
            number[own] = np.arange(len(own))
            at, real = laid_out(batch, p.offsets)
            cells, mask = x[number[at]], real[..., None]
            sides = {side: read(weights, side, cells, mask) for side in "><"}
            both = np.concatenate([sides[s][0] for s in "><"], 2)
            wrong = np.where(real, sigmoid((both @ weights["out"])[..., 0] + weights["out bias"]) - labels[at], 0)[..., None].astype(np.float32) / len(own)
            slopes["out"], slopes["out bias"] = np.einsum("tbh,tbo->ho", both, wrong), wrong.sum((0, 1))
            d_both = wrong @ weights["out"].T
            d_cells = sum(unread(weights, slopes, s, cells, mask, sides[s][1], d) for s, d in zip("><", np.split(d_both, 2, axis=2), strict=True))
            d_x = np.zeros_like(x)
            np.add.at(d_x, number[at[real]], d_cells[real])
            for key, ids, ends, d in (("paths", p.path_ids, p.path_ends, d_x[:, :WIDTH]), ("words", p.word_ids, p.word_ends, d_x[:, WIDTH : 2 * WIDTH] * shown)):
                n = ends[own + 1] - ends[own]
                flat = np.repeat(ends[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
                shares = (d / np.maximum(n, 1)[:, None]).T
                slopes[key] = np.stack([np.bincount(ids[flat], np.repeat(s, n), len(weights[key])) for s in shares], 1).astype(np.float32)
            step += 1
            for k, g in slopes.items():
                speed[k] = 0.9 * speed[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                weights[k] -= ((0.003 if k == "words" else 0.012) * (1 - done / rounds) * (speed[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return weights


def inputs_of(weights: dict, p: Pages, own: np.ndarray) -> np.ndarray:
    """:func:`inputs` of some blocks only."""
    def some(ids, ends):
        n = ends[own + 1] - ends[own]
        return ids[np.repeat(ends[own] - np.cumsum(n) + n, n) + np.arange(n.sum())], np.concatenate(([0], np.cumsum(n)))

    return inputs(weights, Pages(*some(p.path_ids, p.path_ends), *some(p.word_ids, p.word_ends), p.statistics[own], p.offsets))


def train(pages: DataFrame, html_col: str = "html", sample: int = 200, longest: int = 50_000, layouts: int = 4, seed: int = 1) -> dict[str, np.ndarray]:
    """Train the labeller on at most ``sample`` pages of up to ``longest`` characters.

    The sample is drawn by the hash of the page, so it depends on the table's content only.
    Each page counts three times as it is, if its markup names an article, and ``layouts`` times laid
    out anew. Where no page's markup says what the article is, each page's long blocks stand
    for one. An empty table gives a labeller that has learnt nothing.
    """
    usable = pages.select(F.col(html_col).alias("page"), F.xxhash64(html_col).alias("_hash")).where(F.length("page").between(1, longest)).distinct()
    # The hash's range is cut first, so that sorting the sample takes only a few times its size.
    share = min(1.0, 4 * sample / max(1, pages.count()))
    near = usable.where(F.col("_hash") <= int(-(1 << 63) + share * ((1 << 64) - 1)) if share < 1 else F.lit(True))
    drawn = [list(blocks(r.page)) for r in near.orderBy("_hash", "page").limit(sample).collect()]
    labelled = [(page, by_markup(page)) for page in drawn]
    if all(y is None for _, y in labelled):
        labelled = [(page, np.array([len(b.text) > 200 and b.linked < 0.5 for b in page], bool)) for page in drawn]
    labelled = [(page, y) for page, y in labelled if y is not None and y.any()]
    rng = np.random.default_rng(seed)
    texts = [b.text for page, y in labelled for b, main in zip(page, y, strict=True) if main]
    texts = [texts[i] for i in rng.permutation(len(texts))[:2000]]
    others = {k: [] for k in OTHER_PATHS}
    for page, y in labelled:
        for b, main in zip(page, y, strict=True):
            for kind, known in OTHER_PATHS.items():
                if not main and any(path.split()[0] in b.path and path.split()[0] != "div" or path.split()[-1] in b.path and path.split()[-1][0] == "." for path in known):
                    others[kind].append(b.text)
    examples = 3 * labelled
    for page, y in labelled:
        article = [b for b, main in zip(page, y, strict=True) if main]
        examples += [(b, np.array(m)) for b, m in (new_layout(rng, article, texts, others) for _ in range(layouts))]
    return fit(examples, seed=seed)


def label_blocks(page: Column, weights: dict[str, np.ndarray]) -> Column:
    """The blocks of an HTML column in page order: array of (text, score), the score from 0 to 1
    being how likely the block belongs to the article. Null and empty pages have no blocks."""

    @F.arrow_udf("array<struct<text: string, score: float>>")
    def labelled(column: pa.Array) -> pa.Array:
        out, at = [pa.array([], KIND)], 0
        ends = words.text_bytes(column)[1][1:]
        while at < len(column):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_BYTES, side="right")))
            read_pages = [list(blocks(p or "")) for p in column[at:stop].to_pylist()]
            texts = pa.array([b.text for p in read_pages for b in p], pa.string())
            found = pa.StructArray.from_arrays([texts, pa.array(scores(weights, read_pages), pa.float32())], ["text", "score"])
            out.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, read_pages)]), pa.int32()), found))
            at = stop
        return pa.concat_arrays(out)

    return labelled(page)


KIND = pa.list_(pa.struct({"text": pa.string(), "score": pa.float32()}))


def main_text(pages: DataFrame, weights: dict[str, np.ndarray], html_col: str = "html", least: float = 0.5) -> DataFrame:
    """Every row with ``text``, the main text of its page: blocks that score ``least`` or more,
    one a line, and ``n_chars``, its length in characters.

    Rows and all other columns stay, repeated rows too; columns already named text or n_chars
    are replaced. A page without an article, a null and an empty page give an empty text.
    """
    kept = F.filter(F.col("_blocks"), lambda b: b["score"] >= least)
    found = pages.withColumn("_blocks", label_blocks(F.col(html_col), weights))
    return found.withColumn("text", F.array_join(F.transform(kept, lambda b: b["text"]), "\n")).drop("_blocks") \
        .withColumn("n_chars", F.length("text").cast("long"))
