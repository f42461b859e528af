"""Which elements of a page its own style rules hide or show.

Only ``display`` and ``visibility`` matter here.  Selectors of one element are
understood: a tag, classes, an id, or several of these together (``p.note#a``).
Rules with other selectors, and those for certain media only, are passed over.
"""

from __future__ import annotations

import re

PROPERTIES = ("display", "visibility")
STYLES = re.compile(r"<!--.*?(?:-->|\Z)|<script\b.*?(?:</script|\Z)|<style\b([^>]*)>(.*?)(?:</style|\Z)", re.I | re.S)
OTHER_MEDIA = re.compile(r"\bmedia\s*=\s*[\"']?\s*(?!all\b|screen\b)\w", re.I)
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
ELEMENT = re.compile(r"(\*|[a-z][\w-]*)?((?:[.#][\w-]+)*)", re.I)

# A declared value with its weight: whether it is important, how special its selector is, and its place.
Weighed = tuple[tuple, str]


def declarations(source: str) -> dict[str, tuple[bool, str]]:
    """Whether it is important, and the value, by property."""
    found: dict[str, tuple[bool, str]] = {}
    for declaration in source.split(";"):
        name, _, value = declaration.partition(":")
        name = name.strip().lower()
        value, _, important = value.lower().partition("!")
        if name in PROPERTIES and (bool(important) or not found.get(name, (False, ""))[0]):
            found[name] = bool(important), value.strip()
    return found


def top_rules(css: str) -> list[tuple[str, str]]:
    """Selectors and declarations of the rules outside of blocks such as ``@media``."""
    found, depth, start, selector = [], 0, 0, ""
    for mark in re.finditer(r"[{};]", css):
        if mark[0] == "{":
            if not depth:
                selector, start = css[start:mark.start()].strip(), mark.end()
            depth += 1
        elif mark[0] == "}":
            depth = max(0, depth - 1)
            if not depth:
                if not selector.startswith("@"):
                    found.append((selector, css[start:mark.start()]))
                start = mark.end()
        elif not depth:
            start = mark.end()
    return found


class PageStyles:
    """The rules of all ``<style>`` elements of one page."""

    def __init__(self, html: str) -> None:
        # Rules by the last part of their selector: "p", ".note", "#a" or "*".
        self.rules: dict[str, list[tuple[str, set[str], dict[str, Weighed]]]] = {}
        place = 0
        for style in STYLES.finditer(html) if "<style" in html.lower() else ():
            if style[2] is None or OTHER_MEDIA.search(style[1]):
                continue
            for selectors, body in top_rules(COMMENT.sub("", style[2])):
                declared = declarations(body)
                for selector in selectors.split(",") if declared else ():
                    element = ELEMENT.fullmatch(selector.strip())
                    if not element or not element[0]:
                        continue
                    place += 1
                    tag, parts = (element[1] or "*").lower(), re.findall(r"[.#][\w-]+", element[2])
                    special = (sum(x[0] == "#" for x in parts), sum(x[0] == "." for x in parts), tag != "*", place)
                    self.rules.setdefault(parts[-1] if parts else tag, []).append(
                        (tag, set(parts), {name: ((important, 0, *special), value) for name, (important, value) in declared.items()}))

    def of(self, tag: str, attributes: dict[str, str], drawing: bool) -> dict[str, str]:
        """The values of ``display`` and ``visibility`` that the page declares for an element.

        In a drawing they may be attributes too, which any rule outweighs.
        """
        best: dict[str, Weighed] = {
            name: ((False, -1), attributes[name].strip().lower()) for name in PROPERTIES if drawing and name in attributes}
        if self.rules:
            own = {"." + x for x in attributes.get("class", "").split()}
            if "id" in attributes:
                own.add("#" + attributes["id"])
            for part in (tag, "*", *own):
                for rule_tag, parts, declared in self.rules.get(part, ()):
                    if rule_tag in ("*", tag) and parts <= own:
                        for name, weighed in declared.items():
                            best[name] = max(best.get(name, weighed), weighed)
        for name, (important, value) in declarations(attributes.get("style", "")).items():
            weighed = (important, 1), value
            best[name] = max(best.get(name, weighed), weighed)
        return {name: value for name, (_, value) in best.items()}
