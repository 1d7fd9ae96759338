"""The elements and texts of one web page, with a hash of every element's content."""

from __future__ import annotations

import hashlib
import re
from html.parser import HTMLParser

#: Elements that never hold the main text.
ASIDE = frozenset("head script style noscript template nav aside footer form button select textarea dialog menu "
                  "iframe object svg canvas audio video".split())

#: Words in a class, id or role that mark menus, notices, adverts and comments.
ASIDE_WORDS = frozenset(
    "ad ads adslot advert adverts advertisement advertising sponsor sponsored promo promotion banner billboard "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc sidebar aside complementary widget "
    "footer contentinfo masthead toolbar notice notices cookie cookies consent gdpr alert popup modal overlay dialog "
    "newsletter subscribe subscription signup login search share sharing social related recommended "
    "comment comments commentlist disqus replies respond hidden".split())
HEADER_WORDS = frozenset(["header"])
UNNAMED = frozenset("html body main h1 h2 h3 h4 h5 h6".split())
NOT_THIS = frozenset("has with no without not".split())

#: Elements that begin and end a block of text.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section "
                   "select summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Open elements that a new one of this kind ends, and those beyond which it doesn't look.
ENDS = {"li": ("li", ("ul", "ol", "menu")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)), "tr": ("tr td th", ("table",)),
        "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table")), "option": ("option", ("select",))}

#: Elements whose repetition says something about the site, and those of them that count within an article.
TEMPLATES = BLOCKS - {"html", "body", "main", "article", "hr"}
FRAMES = frozenset("aside div dl footer form header menu nav ol search section table ul".split())

PRIME, FACTOR = (1 << 61) - 1, 0x9E3779B97F4A7C15 % ((1 << 61) - 1)


def named_aside(attributes: list[tuple[str, str | None]], words: frozenset[str], inside: bool) -> bool:
    """Whether a class, id or role names one of the words first or last, as in ``ad-slot`` or ``main-menu``.

    Within an article an id is often an anchor, so it has to be the word itself.
    """
    for name, value in attributes:
        if name == "id" and inside:
            if value in words:
                return True
        elif name in ("class", "id", "role"):
            for own in (value or "").split():
                parts = re.split(r"[-_]+|(?<=[a-z])(?=[A-Z])", own)
                if parts[0].lower() not in NOT_THIS and words & {parts[0].lower(), parts[-1].lower()}:
                    return True
        elif name == "hidden":
            return True
    return False


class Outline(HTMLParser):
    """Lists of a page's elements and texts in page order.

    ``texts`` holds pairs of an element's number and a text, or None where a
    block begins or ends.  Elements have a tag, a parent, a hash of all that
    they hold, and whether a rule takes them out of the main text.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.hashes, self.dropped, self.filled = ["#page"], [0], [7], [False], [False]
        self.inside, self.wraps = [False], [False]
        self.texts: list[tuple[int, str | None]] = []
        self.stack, self.number = [0], {}
        last = html.rfind("<")
        cut_off = last >= 0 and html.find(">", last) < 0 and re.match("<[A-Za-z/!?]", html[last:last + 2])
        self.feed(html[:last] if cut_off else html)
        self.close()
        while len(self.stack) > 1:
            self.pop()

    def mix(self, element: int, value: int) -> None:
        self.hashes[element] = (self.hashes[element] * FACTOR + value) % PRIME

    def pop(self) -> None:
        own = self.stack.pop()
        self.number[self.tags[own]] -= 1
        self.mix(self.stack[-1], self.hashes[own])
        self.filled[self.stack[-1]] |= self.filled[own]
        if self.tags[own] in BLOCKS:
            self.texts.append((own, None))

    def end(self, tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        """Close the innermost open element with one of the tags, unless one of ``within`` comes first."""
        if any(self.number.get(tag) for tag in tags):
            for depth in range(len(self.stack) - 1, 0, -1):
                tag = self.tags[self.stack[depth]]
                if tag in tags:
                    while len(self.stack) > depth:
                        self.pop()
                    return
                if tag in within:
                    return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end(("p",), ("td", "th", "button"))
        if tag in ENDS:
            own, within = ENDS[tag]
            self.end(tuple(own.split()), within)
        parent = self.stack[-1]
        if tag in VOID:
            self.texts.append((parent, None if tag == "hr" else " "))
            return
        own, inside = len(self.tags), self.inside[parent]
        words = ASIDE_WORDS if inside else ASIDE_WORDS | HEADER_WORDS
        self.tags.append(tag)
        self.parents.append(parent)
        self.hashes.append(int.from_bytes(hashlib.blake2b(tag.encode("utf-8", "replace"), digest_size=7).digest()))
        self.dropped.append(tag in ASIDE or (tag == "header" and not inside) or (
            tag not in UNNAMED and bool(attributes) and named_aside(attributes, words, inside)))
        self.filled.append(False)
        self.inside.append(inside or tag == "article")
        self.wraps.append(False)
        if tag in ("article", "main") and not self.dropped[own]:
            while not self.wraps[parent]:
                self.wraps[parent] = True
                parent = self.parents[parent]
        self.stack.append(own)
        self.number[tag] = self.number.get(tag, 0) + 1
        if tag in BLOCKS:
            self.texts.append((own, None))

    def handle_endtag(self, tag: str) -> None:
        self.end((tag,))

    def handle_data(self, text: str) -> None:
        own = self.stack[-1]
        if words := text.split():
            digest = hashlib.blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=7)
            self.mix(own, int.from_bytes(digest.digest()))
            self.filled[own] = True
        self.texts.append((own, text))

    def subtrees(self) -> set[int]:
        """Hashes of the elements whose repetition on other pages shows a template.

        Within an article only frames count, under a hash of their own (even
        numbers): its paragraphs may well be quoted elsewhere.
        """
        return {own * 2 + (not inside) for tag, own, inside, filled in zip(self.tags, self.hashes, self.inside, self.filled)
                if filled and tag in (FRAMES if inside else TEMPLATES)}

    def main_text(self, templates: frozenset[int]) -> str:
        """The blocks of the articles, or else of the main element or the whole page, without what is dropped."""
        dropped = [False]
        for at in range(1, len(self.tags)):
            known = self.hashes[at] * 2 + (not self.inside[at])
            by_rule = self.dropped[at] or (known in templates and self.tags[at] in TEMPLATES)
            dropped.append(dropped[self.parents[at]] or (by_rule and not self.wraps[at]))
        taken = [False] * len(self.tags)
        for main in ("article", "main", "#page"):
            for at, tag in enumerate(self.tags):
                taken[at] = not dropped[at] and (tag == main or taken[self.parents[at]])
            if any(taken):
                break
        blocks, own = [], []
        for element, text in [*self.texts, (0, None)]:
            if text is None:
                if words := "".join(own).split():
                    blocks.append(" ".join(words))
                own = []
            elif taken[element]:
                own.append(text)
        return "\n\n".join(blocks)
