"""Synthetic training pages for when no labelled data is available: common layouts with filler text.

Apart from boilerplate phrases, node features do not depend on the wording, so the filler only
needs realistic lengths. Some pages use semantic tags, some identify sections by CSS class, and
some have no cues at all.
"""

from collections.abc import Callable, Iterator
from random import Random

# Maps each page section to its semantic tag and commonly used CSS class names.
PAGE_SECTIONS = {
    "article": (
        "article",
        "post entry story article-body post-content main-content articleBody",
    ),
    "body": ("div", "entry-content article-text story-body content prose"),
    "main": ("main", "main content primary container page"),
    "wrapper": ("div", "wrapper container page row layout sidebar-right site"),
    "headline": ("header", "entry-header post-title headline article-header"),
    "menu": ("nav", "nav menu navbar main-menu top-nav breadcrumbs pagination"),
    "header": ("header", "header masthead site-header topbar"),
    "footer": ("footer", "footer site-footer copyright legal foot"),
    "sidebar": ("aside", "sidebar widget right-rail side-col secondary"),
    "advert": ("div", "ad ads advert ad-slot sponsored promo banner"),
    "notice": ("div", "cookie-notice consent alert modal notice popup cookie-banner"),
    "comments": ("section", "comments comment-list discussion replies reader-comments"),
    "comment": ("article", "comment reply comment-body item"),
    "related": ("div", "related related-posts share social tags recommended read-more"),
    "form": ("form", "newsletter subscribe search signup"),
    "byline": ("div", "byline meta post-meta author"),
}
FILLER = (
    "lorem ipsum dolor sit amet, consectetur elit sed do eiusmod tempor ut labore. "
    * 120
)


def generate_synthetic_pages(
    num_pages: int = 1500, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield an `(html, main_text)` pair for each generated page."""
    rng = Random(seed)
    for _ in range(num_pages):
        generator = _PageGenerator(rng)
        html = generator.page()
        yield html, "\n\n".join(generator.main_blocks)


class _PageGenerator:
    """Generates a single page with a randomly chosen markup style."""

    def __init__(self, rng: Random):
        self.main_blocks: list[str] = []
        self._random = rng
        self._semantic = rng.choice([0, 0, 0.6, 1, 1])
        self._named = rng.choice([0, 0.7, 1, 1, 1])
        self._paragraph_length = rng.choice([15, 80, 200, 300, 600])
        self._phrased = rng.choice([0, 0.8, 0.8])
        self._texts = 0

    def page(self) -> str:
        main_column = (
            self._some(self._advert, self._menu, self._notice, chance=0.2)
            + self._article()
            + self._some(self._related, self._advert, self._form, chance=0.25)
            + self._some(self._comments, chance=0.45)
        )
        columns = [
            self._maybe("main", main_column),
            self._some(self._sidebar, chance=0.45),
        ]
        self._random.shuffle(columns)
        if not self._semantic and self._chance(0.15):
            cells = (f"<td>{column}</td>" for column in columns)
            columns = ["<table><tr>", *cells, "</tr></table>"]
        body = (
            self._some(self._notice, chance=0.25)
            + self._some(self._header, self._menu, chance=0.6)
            + self._maybe("wrapper", "".join(columns))
            + self._some(self._footer, chance=0.8)
            + self._some(self._notice, chance=0.15)
        )
        if self._chance(0.05):
            body = f"<form>{body}</form>"
        return f"<html><body>{self._maybe('wrapper', body)}</body></html>"

    def _article(self) -> str:
        title = (
            self._main("h2" if self._chance(1 / 6) else "h1", 45)
            if self._chance(0.85)
            else ""
        )
        title = self._maybe(
            "headline", title + self._some(self._byline, chance=0.25), chance=0.25
        )
        tag = self._random.choice(["p"] * 10 + ["div", "br"])
        wrapper_tag = self._random.choice(["section", "div", "", "", "", "", ""])
        body = self._section(tag, wrapper_tag)
        for _ in range(self._random.choice([0, 0, 0, 1, 1, 3])):
            body += self._some(self._advert, chance=0.25) + self._section(
                tag, wrapper_tag
            )
        footer = self._some(
            self._related, self._comments, self._footer, self._form, chance=0.08
        )
        if self._chance(0.12):
            return title + self._part("article", body + footer)
        return self._maybe(
            "article", title + self._maybe("body", body, 0.3) + footer, chance=0.82
        )

    def _section(self, tag: str, wrapper_tag: str) -> str:
        num_paragraphs = self._random.choice([1, 1, 2, 3, 5, 9])
        if tag == "br":
            lines = [
                self._main_text(self._paragraph_length) for _ in range(num_paragraphs)
            ]
            return _wrap_in_tag(
                wrapper_tag, "".join(f"{line}<br><br>" for line in lines)
            )
        blocks = [self._main("h2", 30) if self._chance(0.25) else ""]
        for _ in range(num_paragraphs):
            blocks.append(self._main(tag, self._paragraph_length))
            blocks.append(self._exhibit() if self._chance(0.15) else "")
            boilerplate_builders = (
                self._advert,
                self._related,
                self._sidebar,
                self._notice,
            )
            blocks.append(self._some(*boilerplate_builders, chance=0.02))
        return _wrap_in_tag(wrapper_tag, "".join(blocks))

    def _exhibit(self) -> str:
        item_range = range(self._random.randint(2, 5))
        match self._random.choice(
            ["list", "list", "quotation", "code", "table", "figure"]
        ):
            case "list":
                return f"<ul>{''.join(self._main('li', 50) for _ in item_range)}</ul>"
            case "quotation":
                return f"<blockquote>{self._main('p', 120)}</blockquote>"
            case "code":
                return self._main("pre", 120)
            case "table":
                rows = (
                    f"<tr>{self._main('td', 12)}{self._main('td', 20)}</tr>"
                    for _ in item_range
                )
                return f"<table>{''.join(rows)}</table>"
            case _:
                return f"<figure><img>{self._main('figcaption', 50)}</figure>"

    def _menu(self) -> str:
        return self._part("menu", self._links(8))

    def _header(self) -> str:
        site_name = self._block(
            self._random.choice(["h1", "div"]), 15, linked=self._chance(0.6)
        )
        tagline = self._block("p", 40) if self._chance(0.4) else ""
        return self._part(
            "header",
            site_name + tagline + self._some(self._menu, self._form, chance=0.4),
        )

    def _footer(self) -> str:
        links = self._links(9) if self._chance(0.4) else ""
        return self._part("footer", self._remark(70, "©") + links)

    def _sidebar(self) -> str:
        content = (
            self._block("h3", 14) + self._remark(140)
            if self._chance(0.6)
            else self._links(30)
        )
        return self._part(
            "sidebar", content + self._some(self._related, self._advert, chance=0.3)
        )

    def _advert(self) -> str:
        return self._marked("advert", self._remark(60, "Sponsored"))

    def _notice(self) -> str:
        return self._marked("notice", self._remark(110, "Cookies") + self._control(0.6))

    def _byline(self) -> str:
        return self._marked("byline", self._text(25))

    def _form(self) -> str:
        return self._marked("form", self._remark(50, "Subscribe") + self._control(1))

    def _related(self) -> str:
        heading = self._block("h3", 14, phrase="Related") if self._chance(0.6) else ""
        teasers = (
            self._block("h4", 40, linked=True) + self._block("p", 70) for _ in range(3)
        )
        cards = (f"<div>{teaser}</div>" for teaser in teasers)
        items = "".join(cards) if self._chance(0.3) else self._links(30)
        return self._part("related", heading + items)

    def _comments(self) -> str:
        comments = [
            self._block("h3", 12, phrase="Comments") if self._chance(0.7) else ""
        ]
        has_author = not self._named or self._chance(0.6)
        has_reply_link = self._chance(0.4)
        author_tag = self._random.choice(["div", "b"])
        linked = self._chance(0.4)
        for _ in range(self._random.choice([1, 2, 3, 6])):
            author = (
                self._block(author_tag, 14, linked, phrase="says:")
                if has_author
                else ""
            )
            body = self._block("p", self._random.choice([80, 250]))
            body = self._maybe("body", body, chance=0.2)
            reply_link = (
                self._block("span", 4, linked=True, phrase="Reply")
                if has_reply_link
                else ""
            )
            comments.append(
                self._maybe("comment", author + body + reply_link, chance=0.8)
            )
        return self._part(
            "comments", "".join(comments) + self._some(self._form, chance=0.3)
        )

    def _links(self, length: int) -> str:
        item_range = range(self._random.randint(2, 6))
        links = [self._block("span", length, linked=True) for _ in item_range]
        if self._chance(0.3):
            return " | ".join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _remark(self, length: int, phrase: str = "") -> str:
        return self._block(self._random.choice(["p", "span"]), length, phrase=phrase)

    def _control(self, chance: float) -> str:
        return "<input>" if self._chance(chance) else ""

    def _marked(self, section: str, content: str) -> str:
        """Render a section with a class name, trailing link or both to distinguish it from prose."""
        link = (
            self._block("span", 25, linked=True)
            if not self._named or self._chance(0.3)
            else ""
        )
        return self._part(section, f"{content} {link}", named=bool(self._named))

    def _part(self, section: str, content: str, named: bool = False) -> str:
        tag, class_names = PAGE_SECTIONS[section]
        tag = tag if self._chance(self._semantic) else "div"
        if named or self._chance(
            self._named * (1 if tag in ("div", "section") else 0.4)
        ):
            return f'<{tag} class="{self._random.choice(class_names.split())}">{content}</{tag}>'
        return f"<{tag}>{content}</{tag}>"

    def _maybe(self, section: str, content: str, chance: float = 0.45) -> str:
        return self._part(section, content) if self._chance(chance) else content

    def _some(self, *builders: Callable[[], str], chance: float) -> str:
        return "".join(build() for build in builders if self._chance(chance))

    def _main(self, tag: str, length: int) -> str:
        text = self._main_text(length)
        if tag == "p" and self._chance(0.25):
            link_end = self._random.randint(0, min(len(text) // 2, 60))
            text = f'<a href="/">{text[:link_end]}</a>{text[link_end:]}'
        return _wrap_in_tag(tag, text)

    def _main_text(self, length: int) -> str:
        self.main_blocks.append(
            self._text(length, "copyright" if self._chance(0.06) else "")
        )
        return self.main_blocks[-1]

    def _block(
        self, tag: str, length: int, linked: bool = False, phrase: str = ""
    ) -> str:
        text = self._text(length, phrase)
        return _wrap_in_tag(tag, f'<a href="/">{text}</a>' if linked else text)

    def _text(self, median_length: int, phrase: str = "") -> str:
        """Generate filler text that is unique within the page."""
        self._texts += 1
        sigma = 0.9 if median_length > 50 else 0.5
        length = int(median_length * self._random.lognormvariate(0, sigma))
        prefix = phrase if self._chance(self._phrased) else ""
        return f"{prefix} {self._texts} {FILLER[:length]}".strip()

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _wrap_in_tag(tag: str, content: str) -> str:
    return f"<{tag}>{content}</{tag}>" if tag else content
