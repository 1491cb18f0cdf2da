"""Made-up web pages whose blocks are labelled as main text or not.

They show the extractor how sites are laid out: where articles stand, and the
menus, notices, adverts, forms, related links and reader comments around and
inside them.  Words are random syllables, so that only layout is learnt.
"""

from __future__ import annotations

import numpy as np

SYLLABLES = "an be co da el fo gi he in ka la mé no or pa qué ra sa tä un vo wi ys zu".split()
MAIN_NAMES = ["content", "post", "entry-content", "article-body", "story", "main-text", "post-body", "text", "page-content"]
MENU_NAMES = ["menu", "navbar", "nav", "breadcrumb", "top-links", "site-nav", "toc"]
SIDE_NAMES = ["sidebar", "related", "widget", "rail", "more-stories", "recommended", "tags", "share", "social", "author-box"]
AD_NAMES = ["ad", "ads", "advert", "banner", "sponsor", "promo", "ad-slot", "advertisement"]
NOTICE_NAMES = ["cookie", "notice", "consent", "newsletter", "alert", "popup", "subscribe", "gdpr", "modal"]
COMMENT_NAMES = ["comments", "comment-list", "reader-comments", "comment", "responses", "discussion", "replies"]
FOOT_NAMES = ["footer", "site-footer", "legal", "copyright", "bottom"]
HEAD_NAMES = ["header", "site-header", "masthead", "logo", "top"]


class PageMaker:
    """Draws pages; ``page`` gives the HTML and the texts of its main blocks."""

    def __init__(self, seed: int):
        self.rng = np.random.default_rng(seed)

    def pick(self, items: list):
        return items[self.rng.integers(len(items))]

    def words(self, least: int, most: int) -> str:
        count = int(self.rng.integers(least, most + 1))
        drawn = ["".join(self.rng.choice(SYLLABLES, self.rng.integers(1, 5))) for _ in range(count)]
        text = " ".join(drawn)
        return text[0].upper() + text[1:] + self.pick([".", ".", "", "!", "?"])

    def links(self, least: int, most: int) -> str:
        return "".join(f'<li><a href="/x">{self.words(1, 4)}</a></li>' for _ in range(self.rng.integers(least, most + 1)))

    def box(self, tags: list[str], names: list[str], inner: str) -> str:
        tag, name = self.pick(tags), self.pick(names)
        kind = "class" if self.rng.random() < 0.7 else "id"
        extra = "" if tag not in ("div", "section", "ul", "p") and self.rng.random() < 0.5 else f' {kind}="{name}"'
        return f"<{tag}{extra}>{inner}</{tag}>"

    def prose(self, main: list[str]) -> str:
        parts = []
        for k in range(self.rng.integers(1, 14)):
            text = self.words(1, 8) if self.rng.random() < 0.3 else self.words(8, 60)
            main.append(text)
            kind = self.rng.random()
            if k == 0 and kind < 0.7:
                parts.append(f"<h1>{text}</h1>")
            elif kind < 0.1:
                parts.append(f"<h2>{text}</h2>")
            elif kind < 0.2:
                parts.append(f"<ul><li>{text}</li></ul>")
            elif kind < 0.25:
                parts.append(f"<blockquote>{text}</blockquote>")
            elif kind < 0.3:
                parts.append(f"<table><tr><td>{text}</td></tr></table>")
            elif kind < 0.4:
                parts.append(f"<p><b>{text}<br>")
            elif kind < 0.5:
                parts.append(f'<p><a href="/y">{text}</a></p>')
            else:
                parts.append(f"<p>{text}</p>")
        return "".join(parts)

    def noise(self) -> str:
        kind = self.rng.integers(5)
        if kind == 0:
            return self.box(["div", "aside", "div", "p"], AD_NAMES, self.words(2, 15))
        if kind == 1:
            return self.box(["aside", "div", "section"], SIDE_NAMES, f"<h3>{self.words(1, 3)}</h3><ul>{self.links(2, 6)}</ul>")
        if kind == 2:
            return self.box(["div", "section", "div"], NOTICE_NAMES, f"<p>{self.words(5, 25)}</p><button>{self.words(1, 2)}</button>")
        if kind == 3:
            return f'<form action="/s"><label>{self.words(1, 4)}</label><input name="q"><button>{self.words(1, 2)}</button></form>'
        return self.box(["aside", "div"], SIDE_NAMES, "".join(f"<p>{self.words(3, 25)}</p>" for _ in range(self.rng.integers(1, 4))))

    def comments(self) -> str:
        inner = "".join(self.pick(["<p>{}</p>", "<li>{}</li>", "<div><b>x</b><p>{}</p></div>", "<article><p>{}</p></article>"])
                        .format(self.words(2, 40)) for _ in range(self.rng.integers(1, 7)))
        return self.box(["div", "section", "ol"], COMMENT_NAMES, f"<h3>{self.words(1, 3)}</h3>{inner}")

    def page(self) -> tuple[str, set[str]]:
        main: list[str] = []
        chance = self.rng.random
        text = self.prose(main)
        if chance() < 0.3:
            text += self.noise() + self.prose(main)
        if chance() < 0.2:
            text += self.comments()
        shape = self.rng.integers(4)
        if shape == 0:
            text = f"<article>{text}</article>"
        elif shape == 1:
            text = f"<main>{text}</main>"
        elif shape == 2:
            text = self.box(["div"], MAIN_NAMES, text)
        else:
            text = f"<main><article>{text}</article></main>" if chance() < 0.5 else f'<div id="wrap">{self.box(["div", "section"], MAIN_NAMES, text)}</div>'
        top = self.box(["header", "div"], HEAD_NAMES, self.pick(["<h1>{}</h1>", "<a href='/'>{}</a>", "{}"]).format(self.words(1, 5)))
        menu = self.box(["nav", "nav", "div", "ul"], MENU_NAMES, f"<ul>{self.links(3, 9)}</ul>")
        foot = self.box(["footer", "footer", "div"], FOOT_NAMES, "&copy; " * (chance() < 0.6) + self.words(2, 15))
        around = [top * (chance() < 0.5), menu * (chance() < 0.9), self.noise() * (chance() < 0.7), text,
                  self.comments() * (chance() < 0.4), self.noise() * (chance() < 0.4), foot * (chance() < 0.9)]
        return f"<html><head><title>{self.words(2, 6)}</title></head><body>{''.join(around)}</body></html>", set(main)
