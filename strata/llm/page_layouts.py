"""Labelled example pages for the main-text classifier.

Pages are drawn from the ways in which sites lay out articles.  Every element
that is not part of the article carries the attribute ``data-aside``, which
gives the classifier its labels and is never a feature.  Some sites name their
classes by generated codes, which say nothing about an element.
"""

from __future__ import annotations

import random
import re

#: Elements and class names that sites use for each part of a page.  An empty name stands for no class.
PARTS = {
    "menu": (["nav", "nav", "div", "ul", "section"], ["", "menu", "navbar", "nav-main", "navigation", "breadcrumb", "breadcrumbs", "topbar", "toc"]),
    "header": (["header", "header", "div"], ["", "header", "site-header", "masthead", "page-header", "banner", "logo"]),
    "footer": (["footer", "footer", "div"], ["", "footer", "site-footer", "page-footer", "copyright", "legal", "colophon"]),
    "sidebar": (["aside", "aside", "div", "section"], ["", "sidebar", "side", "widget", "related", "related-posts", "recommended", "popular", "tags", "author-box", "more-stories", "trending"]),
    "notice": (["div", "section", "p", "dialog"], ["cookie", "cookie-notice", "consent", "gdpr", "notice", "alert", "popup", "modal", "disclaimer", "paywall", "overlay", "cookie-banner", "message"]),
    "advert": (["div", "section", "aside", "ins", "p"], ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "ad-slot", "sponsor", "adsbygoogle", "banner-ad", "promotion"]),
    "form": (["form", "form", "div"], ["", "newsletter", "subscribe", "signup", "search", "login", "contact-form", "search-form"]),
    "comments": (["section", "div", "ol", "ul"], ["comments", "comment-list", "comment", "responses", "discussion", "replies", "reader-comments", "disqus", "user-comments"]),
    "share": (["div", "ul"], ["share", "social", "share-buttons", "sharing", "follow-us"]),
}
ARTICLE = (["article", "article", "main", "div", "section"],
           ["", "", "content", "article", "post", "entry", "article-body", "post-content", "entry-content", "main-content", "story", "text", "body", "post-body"])


class PageWriter:
    """Draws pages from one random source."""

    def __init__(self, seed: int, coded: float):
        self.random, self.coded = random.Random(seed), coded

    def words(self, least: int, most: int) -> str:
        size = int(least * (most / least) ** self.random.random())
        text = " ".join("x" * self.random.randint(1, 10) + ("," if self.random.random() < 0.08 else ". Y" if self.random.random() < 0.1 else "") for _ in range(size))
        return text.capitalize() + self.random.choice([".", ".", ".", "!", "?", ""])

    def element(self, kind: tuple[list[str], list[str]], inside: str, aside: bool) -> str:
        tag, name = self.random.choice(kind[0]), self.random.choice(kind[1])
        attribute = f' {self.random.choice(["class", "class", "class", "id"])}="{name}"' if name else ""
        if aside and tag in ("div", "section", "p", "ul") and not name:
            attribute = f' class="{self.random.choice([n for n in kind[1] if n])}"'
        return f"<{tag}{attribute}{' data-aside' * aside}>{inside}</{tag}>"

    def links(self, least: int, most: int) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{self.words(1, 5)}</a></li>' for _ in range(self.random.randint(least, most))) + "</ul>"

    def aside(self, part: str) -> str:
        pick = self.random.random()
        paragraphs = "".join(f"<p>{self.words(2, 60)}</p>" for _ in range(self.random.randint(1, 4)))
        inside = {
            "menu": self.links(2, 12), "share": self.links(2, 6),
            "header": f'<a href="#">{self.words(1, 4)}</a>' + (self.links(2, 8) if pick < 0.5 else f"<p>{self.words(2, 10)}</p>"),
            "footer": f"&copy; {self.words(2, 25)}" if pick < 0.5 else self.links(2, 9) + f"<p>{self.words(3, 25)}</p>",
            "sidebar": f"<h3>{self.words(1, 4)}</h3>" + (self.links(2, 9) if pick < 0.5 else paragraphs),
            "notice": self.words(4, 40) + ("<button>OK</button>" if pick < 0.5 else ""),
            "advert": self.words(2, 30) if pick < 0.6 else f'<a href="#">{self.words(2, 12)}</a>',
            "form": f'<label>{self.words(1, 6)}</label><input type="text"><button>{self.words(1, 3)}</button>',
            "comments": f"<h3>{self.words(1, 3)}</h3>" * (pick < 0.5) + "".join(
                f'<div class="{self.random.choice(["comment", "reply", "comment-body"])}"><p>{self.words(3, 60)}</p></div>' if pick < 0.7
                else f"<p>{self.words(3, 60)}</p>" for _ in range(self.random.randint(1, 6))),
        }[part]
        return self.element(PARTS[part], inside, True)

    def block(self) -> str:
        pick, text = self.random.random(), self.words(1, 250)
        if pick < 0.72:
            return f"<p>{text}</p>" if pick < 0.6 else f"<p><b>{text}<br>"
        if pick < 0.80:
            return f"<h2>{self.words(1, 10)}</h2>"
        if pick < 0.85:
            return "<ul>" + "".join(f"<li>{self.words(2, 30)}</li>" for _ in range(self.random.randint(1, 6))) + "</ul>"
        if pick < 0.89:
            return f"<blockquote><p>{text}</p></blockquote>"
        if pick < 0.92:
            return f"<pre>{text}</pre>"
        if pick < 0.95:
            return "<table>" + "".join(f"<tr><td>{self.words(1, 5)}</td><td>{self.words(1, 5)}</td></tr>" for _ in range(self.random.randint(1, 5))) + "</table>"
        if pick < 0.97:
            return f'<figure><img src="#"><figcaption>{self.words(2, 20)}</figcaption></figure>'
        return f"<div>{text}</div>"

    def page(self) -> str:
        some = self.random.random
        blocks = [f"<h1>{self.words(1, 12)}</h1>"] * (some() < 0.85) + [self.block() for _ in range(int(40 ** some()))]
        for part, share in (("advert", 0.25), ("share", 0.2), ("form", 0.1), ("sidebar", 0.15), ("notice", 0.1), ("comments", 0.15)):
            if some() < share:
                blocks.insert(self.random.randint(1, len(blocks)), self.aside(part))
        main = self.element(ARTICLE, "".join(blocks), False)
        for _ in range(self.random.choice([0, 0, 1, 2])):
            main = f"<div{self.random.choice(['', ' class=container', ' id=wrapper', ' class=page'])}>{main}</div>"
        before = [self.aside(p) for p, share in (("notice", 0.3), ("header", 0.5), ("menu", 0.7), ("advert", 0.4), ("form", 0.2), ("sidebar", 0.2)) if some() < share]
        after = [self.aside(p) for p, share in (("share", 0.2), ("comments", 0.35), ("sidebar", 0.4), ("advert", 0.3), ("form", 0.2), ("notice", 0.2), ("footer", 0.8)) if some() < share]
        head = f"<head data-aside><title>{self.words(1, 12)}</title></head>" if some() < 0.9 else ""
        page = f"<!DOCTYPE html><html>{head}<body>{''.join(before)}{main}{''.join(after)}</body></html>"
        if some() >= self.coded:
            return page
        codes: dict[str, str] = {}
        return re.sub(r'\b(class|id)=("[^"]*"|\w+)', lambda m: f'{m[1]}="{codes.setdefault(m[2], "".join(self.random.choices("bcdfghjk0123", k=6)))}"', page)


def labelled_pages(count: int, seed: int = 11, coded: float = 0.3) -> list[str]:
    """``count`` example pages, a share of ``coded`` with generated class names; the same seed gives the same pages."""
    writer = PageWriter(seed, coded)
    return [writer.page() for _ in range(count)]
