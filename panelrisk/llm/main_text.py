"""Main text of web pages by a linear-chain conditional random field over their text blocks.

A page is cut into leaf blocks: runs of text that no block-level tag interrupts.  Each block has
features from its ancestors (tags and the words of their class and id) and from its text.  The field
labels the sequence of blocks as article or not; the best labelling is found by Viterbi.

Names of near ancestors count on their own, apart from those further out: an article in a wrapper called
"sidebar-right" is still an article.  Only names that sites commonly use are counted for this, so wrappers with
meaningless names don't push others away.  Names on ``body`` describe the page and say nothing about its parts.

The field learns from generated pages (``labelled_pages``), whose parts are known: menus, headers,
adverts, notices, sidebars, forms, comments and footers around and within an article, marked up in
the ways that sites commonly do, in several languages, and with and without telling tags and names.
"""

from __future__ import annotations

import functools
import html
import random
import re
import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm import crf
from panelrisk.llm.tables import read

#: Buckets that features are hashed to; many, as pages are full of names that mean nothing.
BUCKETS = 1 << 16

#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "template", "noscript", "svg", "iframe", "object", "textarea", "select", "title"}
#: Elements within a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that a new one of the same kind ends.
SELF_CLOSING = {"p", "li", "option", "tr", "td", "th", "dt", "dd"}

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Names that say what is elsewhere on the page.
_LAYOUT = re.compile(r"(?<!\S)(?:has|with|no)[-_]\S+")

#: Elements nested deeper than this count as siblings, as in browsers.
DEEPEST = 512

#: Words in classes and ids that name a part of a page.
PARTS = {
    "article": "article content entry post story body text main inhalt beitrag artikel contenu contenido articulo".split(),
    "menu": "menu nav navigation navbar breadcrumb breadcrumbs tabs navigationsleiste menue navegacion".split(),
    "head": "header masthead topbar branding logo kopf kopfzeile entete cabecera".split(),
    "foot": "footer copyright colophon legal fuss fusszeile pied pie".split(),
    "side": "sidebar aside widget related recommended popular archive tags seitenleiste verwandt lateral".split(),
    "advert": "ad ads advert advertisement sponsored sponsor promo banner newsletter signup share social werbung anzeige publicite publicidad".split(),
    "notice": "cookie cookies consent notice popup modal alert gdpr privacy hinweis datenschutz aviso".split(),
    "comments": "comments comment commentlist replies reply respond discussion disqus responses kommentare kommentar commentaires comentarios".split(),
    "form": "form search subscribe login contact suche formular".split(),
}
TELLING = {word for words in PARTS.values() for word in words}
#: Tags that name a part as clearly.
PART_TAGS = {"article", "aside", "footer", "form", "header", "main", "nav"}


class Block(NamedTuple):
    text: str
    ancestors: tuple[tuple[str, tuple[str, ...]], ...]  # from the outermost: the tag and the words of its class and id
    linked: float  # share of the text within links


def blocks(page: str) -> list[Block]:
    """Leaf blocks of a page in order, with character references decoded and white space made single."""
    found: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked = at = links = beyond = 0
    shared: tuple | None = None  # the open elements, for all blocks until they change

    def finish() -> None:
        nonlocal linked, shared
        if not pieces:
            return
        text = " ".join("".join(pieces).split())
        if text:
            shared = tuple(open_tags) if shared is None else shared
            found.append(Block(text, shared, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    def hear(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw)
            pieces.append(text)
            linked += len(text) if links else 0

    while m := _MARKUP.search(page, at):
        hear(page[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            finish()
        if m[1] and beyond:
            beyond -= 1
        elif m[1]:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == tag:
                    del open_tags[k:]
                    shared = None
                    break
                if tag in INLINE and open_tags[k][0] not in INLINE:
                    break
        elif tag in HIDDEN and not m[3].endswith("/"):
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            if tag in SELF_CLOSING or tag not in INLINE:
                # A block element ends an open paragraph and inline elements left open in it.
                for k in range(len(open_tags) - 1, -1, -1):
                    if open_tags[k][0] == "p" or (tag in SELF_CLOSING and open_tags[k][0] == tag):
                        del open_tags[k:]
                        shared = None
                        break
                    if open_tags[k][0] not in INLINE:
                        break
            if len(open_tags) >= DEEPEST:
                beyond += 1
                continue
            words = [w for a in _NAMED.findall(m[3]) for w in re.findall(r"[a-z]+", _LAYOUT.sub(" ", "".join(a).lower()))] if m[3] else []
            open_tags.append((tag, tuple(words)))
            shared = None
        if tag == "a" or links:
            links = any(name == "a" for name, _ in open_tags)
    hear(page[at:])
    finish()
    return found


@functools.lru_cache(1 << 16)
def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % (BUCKETS - 1) + 1


def ancestor_features(ancestors: tuple[tuple[str, tuple[str, ...]], ...]) -> list[int]:
    """Feature buckets of the elements around a block: all tags, and telling names by how near they are."""
    inner = [element for element in reversed(ancestors) if element[0] not in ("html", "body")]
    names = [f"own {next((tag for tag, _ in inner if tag not in INLINE), '')}", *dict.fromkeys(tag for tag, _ in inner)]
    near = 0
    for tag, words in inner:
        telling = dict.fromkeys(word for word in words if word in TELLING)
        if tag in PART_TAGS:
            telling[f"<{tag}>"] = None
        names += [f"{near} {word}" for word in telling]
        near = min(2, near + bool(telling))
    names.append(f"named {near}")
    return [_bucket(name) for name in dict.fromkeys(names)]


def page_features(page: list[Block]) -> list[list[int]]:
    """Feature buckets of every block: of its text and of its ancestors, which are looked at once for all blocks that share them."""
    known: dict[int, list[int]] = {}
    features, before = [], None
    for text, ancestors, linked in page:
        if id(ancestors) not in known:
            known[id(ancestors)] = ancestor_features(ancestors)
        own = [
            f"length{min(9, len(text).bit_length())}",
            f"linked{round(4 * linked)}",
            f"ends{text[-1] in '.!?:;\"»”'}",
            f"copyright{text[0] == '©'}",
            f"same{before is not None and (before is ancestors or before[:-1] == ancestors[:-1])}",
            "any",
        ]
        features.append([_bucket(name) for name in own] + known[id(ancestors)])
        before = ancestors
    return features


def page_scores(page: list[Block], field: crf.Model) -> np.ndarray:
    """Label scores of the blocks, each summed over as many features as it has."""
    features = page_features(page)
    begins = np.cumsum([0, *map(len, features[:-1])])
    return np.add.reduceat(field.weights[[bucket for own in features for bucket in own]], begins)


def labelled_pages(seed: int = 3, n: int = 700) -> list[tuple[str, list[str]]]:
    """Generated pages and the blocks of their articles."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(low, high)))

    def sentence(low: int = 1, high: int = 60) -> str:
        return words(low, high).capitalize() + rng.choice([".", ".", ".", "?", "!", "", " |", ":"])

    def part(kind: str, inside: str, tags: tuple[str, ...] = (), hidden: float = 0.0) -> str:
        """An element of a kind: a telling tag, a telling name, or (for the share ``hidden``) neither."""
        tag, name, chance = "div", "", rng.random()
        if chance < hidden:
            name = rng.choice(["", words(1, 2), words(3, 6)])
        elif tags and chance < hidden + 0.4:
            tag, name = rng.choice(tags), rng.choice(["", "", words(1, 1)])
        else:
            tag = rng.choice(["div", "div", "div", "section", "ul"])
            name = rng.choice(["{}", "{}", "{}-{}", "{} {}", "{}_box", "site-{}", "{}-list", "x-{} right"]).format(*(rng.choice(PARTS[kind]) for _ in range(2)))
        inside = f"<li>{inside}</li>" if tag == "ul" else inside
        return f'<{tag} {rng.choice(["class", "class", "id"])}="{name}">{inside}</{tag}>' if name else f"<{tag}>{inside}</{tag}>"

    def menu() -> str:
        return part("menu", "<ul>" + "".join(f'<li><a href="/{k}">{words(1, 2)}</a></li>' for k in range(rng.randint(3, 8))) + "</ul>", ("nav",), 0.3)

    def prose() -> str:
        return rng.choice(["{}", "<p>{}</p>", "<p>{}</p><p>{}</p>", "<h3>{}</h3><p>{}</p>"]).format(sentence(), sentence())

    def comments() -> str:
        replies = [rng.choice(['<div class="comment">{}</div>', "<div>{}</div>", "<li>{}</li>", '<div class="comment-body"><p>{}</p></div>', "<p>{}</p>"]).format(prose()) for _ in range(rng.randint(1, 4))]
        return part("comments", "".join(replies))

    others = {
        "advert": lambda: part("advert", prose()),
        "notice": lambda: part("notice", prose()),
        "side": lambda: part("side", prose(), ("aside",)),
        "comments": comments,
        "form": lambda: part("form", f"<form><label>{sentence()}</label><input name=q><button>Go</button></form>"),
        "head": lambda: part("head", rng.choice(["<a href='/'>{}</a>", "{}", "<p>{}</p>"]).format(words(1, 6)), ("header",)),
        "foot": lambda: part("foot", rng.choice(["&copy; {}", "<p>{}</p>", "{}"]).format(sentence()), ("footer",)),
    }

    made = []
    for _ in range(n):
        around = lambda kind, chance: others[kind]() if rng.random() < chance else ""
        article = [words(2, 12)] if rng.random() < 0.8 else []
        inner = [f"<h1>{article[0]}</h1>"] if article else []
        for _ in range(rng.choice([1, 2, 4, 8, 14])):
            text = " ".join(sentence() for _ in range(rng.randint(1, 5)))
            article.append(text)
            inner.append(rng.choice(["<p>{}</p>"] * 8 + ["<p><b>{}</b></p>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<div>{}</div>", "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>", "<p><a href='/x'>{}</a></p>"]).format(text))
            if rng.random() < 0.06:
                inner.append(others[rng.choice(["advert", "side", "notice"])]())
        if rng.random() < 0.2:
            inner.append(others[rng.choice(["comments", "form"])]())
        body, wraps = "".join(inner), [rng.random() < 0.7 for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))]
        for told in wraps:
            body = part("article", body, ("article", "main"), 0.0 if told else 1.0)
        body = around("notice", 0.3) + around("head", 0.4) + (menu() if rng.random() < 0.8 else "") + around("advert", 0.5) + body
        body += around("side", 0.4) + around("comments", 0.4) + around("form", 0.2) + around("notice", 0.1) + around("foot", 0.8)
        for _ in range(rng.choice([0, 0, 1, 2])):
            # Wrappers around everything, which may name what they hold, if the article is named too; otherwise nothing would tell it.
            name = rng.choice(["page", "wrapper", "{} container", "has-{}", "{}-right", "with-{}", "{}-open"] if any(wraps) else ["page", "wrapper", "has-{}"])
            body = f'<div class="{name.format(rng.choice(sorted(TELLING)))}">{body}</div>'
        made.append((f"<html><body>{body}</body></html>", article))
    return made


@functools.cache
def model() -> crf.Model:
    """The field learnt from the generated pages."""
    pages = [(blocks(page), set(article)) for page, article in labelled_pages()]
    known = [page_features(page) for page, _ in pages]
    longest, most = max(map(len, known)), max(len(own) for page in known for own in page)
    features, labels = np.zeros((len(pages), longest, most), np.int32), np.full((len(pages), longest), -1)
    for i, (page, article) in enumerate(pages):
        for k, own in enumerate(known[i]):
            features[i, k, : len(own)] = own
        labels[i, : len(page)] = [block.text in article for block in page]
    return crf.fit(features, labels, 2, BUCKETS, passes=8)


def main_text(page: str | None, field: crf.Model) -> str:
    """The article's blocks, one a line; empty for a page without any."""
    found = blocks(page or "")
    if not found:
        return ""
    labels = crf.viterbi(page_scores(found, field), field.transitions)
    return "\n".join(block.text for block, label in zip(found, labels) if label)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text, to every row of ``pages`` (html, ...); an existing column of this name is replaced.

    Null and empty pages, and pages without an article, get an empty text.  Unclosed and misnested
    tags are read as browsers do for paragraphs, list items and table cells.
    """
    field = model()

    @F.pandas_udf("string")
    def extracted(documents: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, field) for page in documents], dtype=object)

    return pages.withColumn("text", extracted("html"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    found = extract_main_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
