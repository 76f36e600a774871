"""Labelled pages to train the main-text tagger on.

The pages are made up: random words in the layouts that web sites use. The main text is inside elements
``<maintext>``, which only label it.
"""

from __future__ import annotations

import random

# Names that sites give to the parts of a page, as class or id.
ARTICLE = "article content post entry-content article-body story main-content post-text body-copy".split()
ASIDE = {
    "nav": "nav menu navbar breadcrumb breadcrumbs top-menu pagination toc".split(),
    "header": "header masthead site-header top-bar logo tagline".split(),
    "footer": "footer site-footer copyright legal bottom colophon imprint".split(),
    "aside": "sidebar aside widget related related-posts recommended more-stories rail tags".split(),
    "notice": "notice cookie cookie-notice consent banner alert popup gdpr modal disclaimer".split(),
    "ad": "ad ads advert advertisement ad-slot sponsored promo promotion sponsor".split(),
    "form": "form newsletter subscribe search login signup contact-form".split(),
    "comments": "comments comment comment-list reader-comments respond discussion replies disqus".split(),
    "share": "share social share-buttons follow author-box".split(),
}
# Elements that may hold each part; the first carries its meaning by itself.
ELEMENTS = {"nav": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"], "aside": ["aside", "div", "section"], "form": ["form", "div"]}


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choice("aeiounrstldméüßñç") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
    style = rng.random()
    if style < 0.1:
        words = [w.upper() + "!!" for w in words]
    elif style < 0.2:
        words = [w + rng.choice(["", " |", "***", "&amp;&amp;"]) for w in words]
    return " ".join(words).capitalize() + rng.choice([".", ".", ".", "", "?"])


def _part(rng: random.Random, kind: str) -> str:
    element = rng.choice(ELEMENTS.get(kind, ["div", "section"]))
    plain = element == ELEMENTS.get(kind, [""])[0] and rng.random() < 0.6
    name = "" if plain else f' {rng.choice(["class", "id"])}="{rng.choice(ASIDE[kind])}"'
    if kind in ("nav", "share") or rng.random() < 0.2:
        inner = "<ul>" + "".join(f'<li><a href="/x">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 8))) + "</ul>"
    elif kind == "form":
        inner = f"<label>{_words(rng, 1, 4)}</label><input name=q><button>{_words(rng, 1, 2)}</button>"
    elif kind == "footer":
        inner = f"{rng.choice(['&copy; ', '', '&copy; 2024 '])}{_words(rng, 2, 30)}"
    else:
        inner = "".join(rng.choice(["<p>{}</p>", "<p>{}</p>", "<h3>{}</h3>", "<h2>{}</h2>", "<b>{}</b><br>", "<div>{}</div>", "<td>{}</td>"]).format(_words(rng, 1, 50)) for _ in range(rng.randint(1, 5)))
    return f"<{element}{name}>{inner}</{element}>"


def _main_blocks(rng: random.Random) -> str:
    shapes = ["<p>{}</p>"] * 6 + ["<p>{}", "<p><b>{}<br>", "<h2>{}</h2>", "<h3>{}</h3>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<td>{}</td>"]
    return "".join(rng.choice(shapes).format(_words(rng, 1, rng.choice([4, 30, 120]))) for _ in range(rng.randint(1, 9)))


def labelled_pages(count: int = 400, seed: int = 11) -> list[str]:
    rng, pages = random.Random(seed), []
    for _ in range(count):
        parts = lambda kinds, share: "".join(_part(rng, k) for k in kinds if rng.random() < share)
        title = f"<h1>{_words(rng, 2, 12)}</h1>"
        main = f"<maintext>{title if rng.random() < 0.8 else ''}{_main_blocks(rng)}</maintext>"
        if rng.random() < 0.4:
            main += parts(["ad", "aside", "share", "notice"], 0.4) + f"<maintext>{_main_blocks(rng)}</maintext>"
        if rng.random() < 0.3:
            main += _part(rng, "comments")
        holder = rng.choice(["article", "article", "main", "div", "section", "body"])
        name = f' class="{rng.choice(ARTICLE)}"' if holder in ("div", "section") or rng.random() < 0.3 else ""
        before = parts(["notice", "header", "nav", "ad", "form"], 0.6)
        after = parts(["share", "comments", "aside", "ad", "form", "nav", "footer"], 0.5)
        pages.append(f"<html><body>{before}<{holder}{name}>{main}</{holder}>{after}</body></html>")
    return pages
