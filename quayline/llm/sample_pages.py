"""Invented web pages with known main text, to train the block labeller on.

Sites differ in their elements, in the names of their classes, and in the order
and number of their parts. Words are random, so that layout and the few phrases
typical of page furniture are what can be learned.
"""

from __future__ import annotations

import numpy as np

_SYLLABLES = "an be co da el fi ga ho is ju ka lo mi ne or pu qua re si tu un ve wi xo ya zé".split()

# Parts of a page that aren't its article: elements, class names, typical phrases.
_FURNITURE = {
    "menu": ("nav ul div header", "nav menu navbar navigation main-menu breadcrumb topnav tabs", [
        "Home", "About us", "Contact", "Products", "News", "Sign in", "Search", "More"]),
    "header": ("header div", "header site-header masthead top banner branding logo", [
        "Welcome", "The daily site", "Your account", "Skip to content"]),
    "sidebar": ("aside div section", "sidebar side widget related rail recommended popular", [
        "Related posts", "Most read", "Recent articles", "You may also like", "Tags", "Archives"]),
    "advert": ("div aside section", "ad ads advert advertisement sponsored promo sponsor banner-ad", [
        "Advertisement", "Sponsored", "Buy now", "Special offer", "Limited time only"]),
    "notice": ("div section aside", "cookie cookie-banner consent notice gdpr alert popup modal", [
        "We use cookies", "Accept all", "This site uses cookies to improve your experience",
        "Privacy settings", "Please enable JavaScript"]),
    "form": ("form div section", "form newsletter subscribe signup login search-form", [
        "Subscribe to our newsletter", "Your email address", "Submit", "Password", "Log in"]),
    "share": ("div ul", "share social sharing follow toolbar", [
        "Share", "Tweet", "Follow us", "Print", "Email this page"]),
    "comments": ("section div ol", "comments comment-list discussion responses replies comment", [
        "Leave a reply", "Reply", "3 comments", "says:", "Report abuse", "Log in to comment"]),
    "footer": ("footer div", "footer site-footer bottom colophon copyright legal", [
        "© 2020 All rights reserved", "Terms of use", "Privacy policy", "Imprint", "©", "· Contact"]),
}
_BEFORE, _AFTER = ("menu", "header", "notice", "advert", "form", "sidebar"), (
    "share", "comments", "sidebar", "advert", "form", "notice", "footer")
_ARTICLE = "article main div section".split()
_ARTICLE_NAMES = "content post article article-body entry story text body post-content main page".split()


class _Writer:
    def __init__(self, rng: np.random.Generator):
        self.rng, self.parts, self.labels = rng, [], []

    def chance(self, p: float) -> bool:
        return self.rng.random() < p

    def one(self, choices):
        return choices[self.rng.integers(len(choices))]

    def words(self, least: int, most: int) -> str:
        n = int(self.rng.integers(least, most + 1))
        picked, lengths = self.rng.integers(len(_SYLLABLES), size=(n, 4)).tolist(), self.rng.integers(1, 5, n)
        text = " ".join("".join(_SYLLABLES[i] for i in row[:m]) for row, m in zip(picked, lengths))
        return text.capitalize() + "." * self.chance(0.8)

    def block(self, tag: str, text: str, main: bool, link: bool = False) -> None:
        text = f'<a href="#">{text}</a>' if link else text
        self.parts.append(f"<{tag}>{text}" + f"</{tag}>" * (tag != "p" or self.chance(0.8)))
        self.labels.append(main)

    def opening(self, tag: str, names: list[str], named: float) -> str:
        own = [self.one(names)] if self.chance(named) else []
        own += [self.words(1, 1).strip(".").lower()] if self.chance(0.2) else []
        return f'<{tag} class="{" ".join(own)}">' if own else f"<{tag}>"

    def furniture(self, kind: str) -> None:
        tags, names, phrases = _FURNITURE[kind]
        tag = self.one(tags.split())
        # A plain element without a telling name would have no telling sign at all.
        self.parts.append(self.opening(tag, names.split(), 0.3 if tag in ("nav", "footer", "aside",
                                                                       "header", "form") else 1.0))
        listed = kind in ("menu", "share") or self.chance(0.3)
        inner = self.one(["li", "li", "div"]) if listed else self.one(["p", "div", "", ""])
        for _ in range(int(self.rng.integers(3, 9)) if listed else int(self.rng.integers(1, 4))):
            prose = self.chance(0.5 if not listed else 0.1)
            text = self.words(5, 40) if prose else (
                self.one(phrases) if self.chance(0.6) else self.words(1, 4))
            if kind == "footer" and self.chance(0.5):
                text = f"&copy; {text}"
            self.block(inner or "div", text, False, link=listed and self.chance(0.8))
            if not inner:  # text right inside the part
                self.parts[-1] = self.parts[-1].removeprefix("<div>").removesuffix("</div>")
                break
        self.parts.append(f"</{tag}>")

    def article(self) -> None:
        tag = self.one(_ARTICLE)
        self.parts.append(self.opening(tag, _ARTICLE_NAMES, 0.5))
        if self.chance(0.9):
            self.block(self.one(["h1", "h1", "h2"]), self.words(1, 14), True)
        longest = self.one([6, 30, 90, 90])
        same = self.words(1, 6) if self.chance(0.15) else None  # some texts repeat one line
        for _ in range(int(self.rng.integers(0, self.one([16, 16, 16, 16, 70])))):
            kind = self.rng.random()
            if same or kind < 0.75:
                self.block("p", same or self.words(1, longest), True, link=self.chance(0.03))
            elif kind < 0.83:
                self.block(self.one(["h2", "h3"]), self.words(1, 8), True)
            elif kind < 0.9:
                self.parts.append("<ul>")
                for _ in range(int(self.rng.integers(1, 5))):
                    self.block("li", self.words(1, 20), True)
                self.parts.append("</ul>")
            elif kind < 0.96:
                self.block(self.one(["blockquote", "pre", "figcaption", "td", "div"]),
                           self.words(2, 40), True)
            elif self.chance(0.5):
                self.furniture(self.one(["advert", "share", "form"]))
        self.parts.append(f"</{tag}>")


def sample_page(rng: np.random.Generator) -> tuple[str, list[bool]]:
    """A page, and for each of its text blocks whether it belongs to the main text."""
    page = _Writer(rng)
    wrapped = page.chance(0.4)
    page.parts.append("<html><body>" + '<div class="wrapper">' * wrapped)
    for kind in rng.permutation(_BEFORE)[: rng.integers(0, 4)]:
        page.furniture(kind)
    page.article()
    for kind in rng.permutation(_AFTER)[: rng.integers(0, 5)]:
        page.furniture(kind)
    page.parts.append("</div>" * wrapped + "</body></html>")
    return "".join(page.parts), page.labels
