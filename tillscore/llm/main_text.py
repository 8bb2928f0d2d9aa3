"""Extract a web page's main text with a linear-chain conditional random field.

A page is a sequence of text blocks, the leaves of its element tree.  Each block has
features of its ancestors' tags, classes and ids and of its text; neighbouring blocks tend
to belong together.  The field learns from labelled pages, which are put together here from
common page parts, and the most likely labelling of a page (Viterbi) gives its main text.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from functools import lru_cache
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.sources.tables import read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^<>\"'])*+(?<=/)>"
    r"|<(script|style|noscript|template|svg|textarea|select)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    # A tag with a stray quote ends at the next >.
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^<>\"'])*+(?=>)|[^>]*)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
PAGE = set("html body".split())


def blocks(page: str) -> list[tuple[str, list[str]]]:
    """The page's text blocks in order, each with the features that say what it is."""
    found: list[tuple[str, list[str]]] = []
    stack: list[tuple[str, list[str]]] = []
    parts: list[str] = []
    linked = at = 0
    inside_link = False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            features = list(dict.fromkeys(f for _, own in stack for f in own)) or ["no parent"]
            size = len(text)
            features += ["long" if size > 200 else "medium" if size > 60 else "short"]
            if 2 * linked > size:
                features.append("links")
            found.append((text, features))
        parts.clear()
        linked = 0

    for match in MARKUP.finditer(page):
        if match.start() > at:
            parts.append(page[at : match.start()])
            linked += inside_link * (match.start() - at)
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            inside_link = not match[2]
        if tag in INLINE or "-" in tag:  # elements with a hyphen are a page's own
            continue
        if tag == "br":
            parts.append(" ")
            continue
        close()
        if match[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            if stack and stack[-1][0] == tag and tag in ("p", "li", "td", "tr", "dd", "dt", "option"):
                stack.pop()  # these end where the next one starts
            names = re.split(r"[^a-z]+", " ".join(NAMES.findall(match[4])).lower()) if match[4] else []
            stack.append((tag, [*([] if tag in PAGE else [f"<{tag}>"]), *(f".{name}" for name in names if name)]))
    parts.append(page[at:])
    close()
    return found


class Field:
    """Two labels (1: main text), a weight per feature, and weights between neighbours."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.steps = [[0.0, 0.0], [0.0, 0.0]]

    def lean(self, features: list[str]) -> float:
        return sum(self.weights.get(f, 0.0) for f in features)

    def learn(self, page: list[list[str]], labels: list[int], rate: float) -> None:
        """One gradient step on the likelihood, with expectations by forward and backward sums."""
        both = lambda a, b: max(a, b) + log(1 + exp(-abs(a - b)))
        lean, n, t = [self.lean(f) for f in page], len(page), self.steps
        ahead = [(0.0, lean[0])]
        for x in lean[1:]:
            a, b = ahead[-1]
            ahead.append((both(a + t[0][0], b + t[1][0]), both(a + t[0][1], b + t[1][1]) + x))
        behind = [(0.0, 0.0)]
        for x in reversed(lean[1:]):
            a, b = behind[-1]
            behind.append((both(a + t[0][0], b + x + t[0][1]), both(a + t[1][0], b + x + t[1][1])))
        behind.reverse()
        total = both(*ahead[-1])
        change = [[0.0, 0.0], [0.0, 0.0]]
        for i in range(n - 1):
            change[labels[i]][labels[i + 1]] += 1
            for a in (0, 1):
                for b in (0, 1):
                    change[a][b] -= exp(ahead[i][a] + t[a][b] + b * lean[i + 1] + behind[i + 1][b] - total)
        for features, label, a, b in zip(page, labels, ahead, behind):
            step = rate * (label - exp(a[1] + b[1] - total))
            for f in features:
                self.weights[f] = self.weights.get(f, 0.0) * (1 - 1e-4) + step
        for a in (0, 1):
            for b in (0, 1):
                t[a][b] += rate * change[a][b]

    def decode(self, page: list[list[str]]) -> list[int]:
        """The most likely labels."""
        t, scores, back = self.steps, (0.0, 0.0), []
        for i, features in enumerate(page):
            options = [[scores[a] + (t[a][b] if i else 0.0) for a in (0, 1)] for b in (0, 1)]
            back.append([int(o[1] > o[0]) for o in options])
            scores = (max(options[0]), max(options[1]) + self.lean(features))
        label, labels = int(scores[1] > scores[0]), []
        for choice in reversed(back):
            labels.append(label)
            label = choice[label]
        return labels[::-1]


# Parts of common page layouts; "{}" stands for text.  The words are filler.
MAIN = ["{}", "{}", "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>', '<div id="main">{}</div>',
        '<div class="post entry">{}</div>', '<article class="post">{}</article>', '<section class="article body">{}</section>', "<article><section>{}</section></article>"]
INNER = ["<p>{}</p>", "<p>{}</p>", "<p>{}", "<h2>{}</h2>", "<h3>{}</h3>", "<ul><li>{}</li><li>{}</li></ul>", "<ol><li>{}</li></ol>", "<blockquote>{}</blockquote>",
         "<pre>{}</pre>", "<table><tr><td>{}</td><td>{}</td></tr></table>", "<figure><figcaption>{}</figcaption></figure>", "<div>{}</div>", "<dl><dt>{}</dt><dd>{}</dd></dl>"]
OTHER = ['<nav><ul><li><a href="/">{}</a></li><li><a href="/">{}</a></li></ul></nav>', "<header><p>{}</p></header>", '<div class="header">{}</div>', "<footer>{}</footer>",
         "<footer><p>{}</p></footer>", '<div class="footer"><p>{}</p></div>', "<aside><p>{}</p></aside>", '<div class="sidebar"><h3>{}</h3><ul><li><a href="/">{}</a></li></ul></div>',
         '<div class="ad">{}</div>', '<div class="ads advert banner"><p>{}</p></div>', '<div class="sponsored promo">{}</div>', '<div class="cookie notice"><p>{}</p></div>',
         '<div class="consent banner">{}</div>', "<form><p>{}</p><button>{}</button></form>", '<div class="newsletter subscribe"><p>{}</p></div>',
         '<section id="comments"><div class="comment"><p>{}</p></div><div class="comment"><p>{}</p></div></section>', '<div class="comments"><ul><li class="comment">{}</li></ul></div>',
         '<div class="related"><a href="/">{}</a></div>', '<div class="share social"><a href="/">{}</a></div>', '<div class="menu"><a href="/">{}</a></div>', '<div class="breadcrumb">{}</div>']


def labelled_pages(count: int = 400) -> Iterator[tuple[str, set[str]]]:
    """Pages put together from the parts above, and which of their texts are main text."""
    rng = random.Random(5)
    number = 0

    def fill(part: str, main: set[str] | None) -> str:
        nonlocal number
        while "{}" in part:
            number += 1
            text = f"w{number} " + "filler " * rng.choice([1, 3, 8, 20, 60])
            if main is not None:
                main.add(text.strip())
            part = part.replace("{}", text, 1)
        return part

    for _ in range(count):
        main: set[str] = set()
        inner = [fill(part, main) for part in ["<h1>{}</h1>", *rng.choices(INNER, k=rng.randrange(1, 8))]]
        for _ in range(rng.randrange(3)):  # adverts, forms and comments also stand inside articles
            inner.insert(rng.randrange(1, len(inner) + 1), fill(rng.choice(OTHER[6:]), None))
        body = [fill(part, None) for part in rng.choices(OTHER, k=rng.randrange(1, 5))] + [rng.choice(MAIN).replace("{}", "".join(inner))]
        body += [fill(part, None) for part in rng.choices(OTHER, k=rng.randrange(1, 5))]
        yield f"<html><head><title>{fill('{}', None)}</title></head><body>{''.join(body)}</body></html>", main
    for _ in range(count // 20):  # text without any markup
        plain: set[str] = set()
        yield fill("{}", plain), plain


@lru_cache(1)
def trained_field() -> Field:
    field = Field()
    pages = [([f for _, f in found], [int(text in main) for text, _ in found]) for found, main in ((blocks(p), main) for p, main in labelled_pages())]
    for turn in range(12):
        for page, labels in pages:
            field.learn(page, labels, 0.2 / (1 + turn / 4))
    return field


def main_text(page: str | None, field: Field) -> str:
    found = blocks(page or "")
    return "\n".join(text for (text, _), label in zip(found, field.decode([f for _, f in found]) if found else []) if label)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Each page's main text: page_id, url, text and n_chars.

    Takes page_id, url and html; other columns are ignored.  Blocks are joined by line
    breaks; white space inside a block becomes one space.  Null and empty pages, and pages
    without main text, give an empty text.  Repeated rows are each returned.
    """
    field = trained_field()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text(page.as_py(), field) for page in part.column("html")]
                yield pa.record_batch({"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string())})

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return pages.mapInArrow(extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
