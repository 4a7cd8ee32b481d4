"""Made-up page layouts with known labels, to train the block labeller on."""

from __future__ import annotations

import math
import random

from riskframe.llm.page_blocks import Block

# Markup around an article: element and names.
ARTICLE = ("article", "main", "article post", "div content", "div article body", "div post entry",
           "div entry content", "div story", "section article", "main content", "div main text",
           "div page body", "div markdown", "div")
ARTICLE_PARTS = ("h1", "h2", "h3", "p", "p", "p", "p", "p", "p b", "p a", "p em", "ul li", "ol li",
                 "blockquote p", "pre", "table tr td", "figure figcaption", "div", "section p",
                 "header h1", "p strong")
# Markup around everything else, and words that such blocks often hold.
AROUND = {
    "nav|nav menu|div nav|div navbar|div menu|ul menu|div breadcrumb|header nav|div navigation|"
    "div topbar|div pagination": "home about contact menu next previous blog news products",
    "header|div header|div masthead|header site header|div banner|div logo": "welcome logo site",
    "footer|div footer|footer site footer|div copyright|div bottom|div legal":
        "© copyright rights reserved privacy terms imprint ·",
    "aside|div sidebar|div widget|aside related|div related|div recommended|div popular|"
    "section sidebar|div trending|div tags": "related popular recent posts more read",
    "div cookie|div notice|div consent|div alert|div cookie banner|div gdpr|div popup|div modal|"
    "section notice|div warning|dialog|div message|div announcement|p notice":
        "cookies accept we use site continue notice agree",
    "div ad|div ads|div advert|div advertisement|div sponsor|div sponsored|div promo|aside ad|"
    "section ad|div ad slot|div adsense|ins ads|div banner ad|div commercial":
        "advertisement sponsored buy now offer sale shop",
    "form|div form|form search|form login|div newsletter|form subscribe|div signup|fieldset|"
    "div search|form newsletter|div subscribe": "email subscribe search submit name password",
    "div comments|section comments|div comment|ol comment list|div comment body|div replies|"
    "ul comments|div disqus|article comment|div responses|div discussion|div comment thread|"
    "div reader comments|aside comments": "reply says comment ago posted replies comments",
    "div share|div social|ul share|div toolbar|div buttons|div share buttons":
        "share tweet like follow print",
}
AROUND_PARTS = ("p", "p", "ul li a", "ul li", "li", "a", "span", "div", "div p", "h3", "h2", "h4",
                "button", "label", "", "", "p a", "option", "small", "article")
TAGS = frozenset("article main div section p h1 h2 h3 h4 b a em strong ul ol li blockquote pre table "
                 "tr td figure figcaption header footer nav aside form fieldset dialog ins span "
                 "button label option small".split())
SYLLABLES = "an er on in the re ti ou st nd ha ly ed es or en ing al ar de la que le un zu ei".split()

WORDS = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", *SYLLABLES[:8])]


def _path(markup: str) -> tuple[str, ...]:
    """"div comment list" is an element and its names; "ul li a" are nested elements."""
    names = markup.split()
    return tuple(f"<{n}>" if i == 0 or n in TAGS and names[0] in TAGS and all(
        m in TAGS for m in names[:i]) else n for i, n in enumerate(names))


def _text(rng: random.Random, longest: int, special: list[str]) -> str:
    n = int(math.exp(rng.uniform(0, math.log(longest))))
    # One text in ten repeats few words, so that no single word decides.
    words = rng.choices(rng.choices(WORDS, k=rng.randint(1, 3)) if rng.random() < 0.1 else WORDS,
                        k=n)
    for word in special:
        if rng.random() < 0.25:
            words[rng.randrange(n)] = word
    return " ".join(words)


def _region(rng: random.Random, outer: tuple[str, ...], kind: str, most: int) -> list[tuple[Block, bool]]:
    box = _path(rng.choice(kind.split("|")))
    special = AROUND[kind].split()
    parts = rng.choices(AROUND_PARTS, k=2)
    return [(Block(outer + box + _path(rng.choice(parts)),
                   _text(rng, 60 if "comment" in kind or "ad|" in kind else 25, special)), False)
            for _ in range(rng.randrange(1, most))]


def made_page(rng: random.Random) -> list[tuple[Block, bool]]:
    """Blocks of one invented page, each with whether it belongs to the article."""
    body = ("<html>", "<body>") + (("<div>", rng.choice(
        ("wrapper", "container", "page", "site", "layout"))) if rng.random() < 0.4 else ())
    kinds = list(AROUND)
    page = []
    for _ in range(rng.randrange(0, 4)):
        page += _region(rng, body, rng.choice(kinds), 8)
    box = body + _path(rng.choice(ARTICLE))
    if rng.random() < 0.95:
        for i in range(int(math.exp(rng.uniform(0, math.log(80))))):
            part = "h1" if i == 0 and rng.random() < 0.7 else rng.choice(ARTICLE_PARTS)
            # Articles mention cookies and offers too.
            special = AROUND[rng.choice(kinds)].split() if rng.random() < 0.4 else []
            page.append((Block(box + _path(part), _text(rng, 150, special)), True))
            if rng.random() < 0.05:
                page += _region(rng, box, rng.choice(kinds), 4)
    for _ in range(rng.randrange(0, 4)):
        page += _region(rng, box if rng.random() < 0.2 else body, rng.choice(kinds), 8)
    return page or made_page(rng)
