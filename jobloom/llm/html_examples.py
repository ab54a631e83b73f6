"""Generate training examples for the block labeller without manual annotation.

Crawled pages whose markup identifies the article are used directly as examples. Their text is also inserted into
synthetic layouts, with and without descriptive tags and class names, so the labeller learns not to rely on such markup.
"""

import random
from collections.abc import Sequence
from html import escape

from jobloom.llm.html_blocks import Block, tokenize_class_names, extract_leaf_blocks

Example = tuple[list[Block], list[bool]]

# Maps each page section to its semantic tag and its common class names.
PAGE_SECTIONS = {
    "article": (
        "article",
        "article post entry-content story article-body post-content main-content content text",
    ),
    "header": ("header", "header site-header masthead topbar top-bar branding"),
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu breadcrumb breadcrumbs crumbs pagination pager",
    ),
    "sidebar": (
        "aside",
        "sidebar side side-bar rail widget complementary related related-posts recommended popular",
    ),
    "notice": (
        "dialog",
        "cookie cookies cookie-banner consent gdpr notice alert popup modal overlay paywall",
    ),
    "advert": (
        "aside",
        "ad ads advert adverts advertisement ad-slot adsbygoogle sponsor sponsored promo banner",
    ),
    "sharing": ("footer", "share sharing social share-buttons tags toolbar"),
    "form": ("form", "newsletter subscribe signup login search"),
    "comments": (
        "section",
        "comments comment comment-list discussion replies responses reader-comments disqus",
    ),
    "footer": ("footer", "footer site-footer foot copyright legal colophon bottom"),
}
# Typical phrases for each boilerplate section, pipe-delimited.
BOILERPLATE_PHRASES = {
    "header": "Skip to content|Sign in|Welcome to our site",
    "menu": "Home|About us|Contact|News|Next|Previous|Startseite|Accueil|Inicio",
    "sidebar": "Related articles|Most read|Popular posts|You may also like|Read more|Archives",
    "notice": "We use cookies to improve your experience.|Accept all cookies|Please enable JavaScript in your browser.",
    "advert": "Advertisement|Sponsored|Buy now and save|Anzeige|Publicité|Publicidad",
    "sharing": "Share this|Share on social media|Print|Tags",
    "form": "Subscribe to our newsletter|Your email address|Search|Sign up|Submit",
    "comments": "Comments|3 comments|Leave a reply|Reader comments|Kommentare|Commentaires|Comentarios",
    "footer": "© All rights reserved.|Copyright|Privacy policy|Terms of use|Impressum",
}
NEUTRAL_CLASS_NAMES = "container wrapper page row col inner box block body item text content main layout grid".split()

_BOILERPLATE_TOKENS = {"nav", "aside", "footer", "form", "dialog", "button"}.union(
    *(
        tokenize_class_names(class_names)
        for section, (_, class_names) in PAGE_SECTIONS.items()
        if section not in ("article", "header")
    )
)

# Private-use character that marks article blocks. It is stripped after the page is parsed.
_MAIN_TEXT_MARKER = chr(0xE000)


def label_from_markup(blocks: list[Block]) -> Example | None:
    """Label blocks from the page's markup, or return None unless most of its text is `article` content."""
    labels = [
        "article" in block.path and _BOILERPLATE_TOKENS.isdisjoint(block.path)
        for block in blocks
    ]
    net_article_chars = sum(
        len(block.text) * (1 if label else -1)
        for block, label in zip(blocks, labels, strict=True)
    )
    return (blocks, labels) if net_article_chars > 0 else None


class SyntheticLayoutGenerator:
    """Generates synthetic pages from text passages. Article and boilerplate text are sampled from the same passages."""

    def __init__(self, passages: Sequence[str], seed: int) -> None:
        self._random = random.Random(seed)
        self._words = " ".join(passages).replace(_MAIN_TEXT_MARKER, "").split() or [
            "Some",
            "running",
            "text.",
        ]
        self._words *= -(-200 // len(self._words))
        self._styles = ["semantic"]

    def example(self) -> Example:
        """Generate a labelled page using semantic tags, descriptively named `div`s, opaque `div`s, or a mix."""
        self._styles = self._pick(
            ["semantic"], ["named"], ["opaque"], ["semantic", "named", "opaque"]
        )
        page = (
            self._pick(self._article, self._body, self._no_article)()
            if self._sometimes(0.18)
            else self._page()
        )
        blocks = extract_leaf_blocks(self._wrapped(page))
        unmarked_blocks = [
            block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
            for block in blocks
        ]
        return unmarked_blocks, [_MAIN_TEXT_MARKER in block.text for block in blocks]

    def _page(self) -> str:
        top = (
            self._some("notice", 0.3)
            + self._some("header menu", 0.7)
            + self._some("notice advert", 0.25)
        )
        middle = self._some("menu advert", 0.15) + self._article()
        middle += self._some("sharing advert sidebar comments form", 0.3)
        if "semantic" in self._styles and self._sometimes(0.5):
            middle = f"<main>{middle}</main>"
        columns = [
            self._some("sidebar", 0.25),
            self._wrapped(middle),
            self._some("sidebar", 0.5),
        ]
        bottom = self._some("footer", 0.85) + self._some("notice", 0.2)
        if self._sometimes(0.15):
            template = self._pick(
                "{}<table><tr><td>{}</table>{}",
                "<table><tr><td>{}<tr><td>{}<tr><td>{}</table>",
            )
            return template.format(top, "<td>".join(columns), bottom)
        page = top + self._wrapped("".join(columns)) + bottom
        # Some frameworks wrap the whole page in a single form.
        return f"<form>{page}</form>" if self._sometimes(0.04) else page

    def _no_article(self) -> str:
        self._styles = ["semantic", "named"]
        sections = self._random.sample(
            list(BOILERPLATE_PHRASES), self._random.randint(1, 3)
        )
        return "".join(
            self._furniture(section, in_article=False) for section in sections
        )

    def _article(self) -> str:
        style = self._pick(*self._styles)
        title = (
            self._main(self._pick("h1", "h1", "h1", "h1", "h2", "div"), 12)
            if self._sometimes(0.9)
            else ""
        )
        if style != "opaque" and self._sometimes(0.25):
            title = self._pick(
                "<header>{}</header>", '<div class="entry-header title">{}</div>'
            ).format(title)
        body = self._body()
        if self._sometimes(0.5):
            body += (
                self._some(
                    "advert advert sidebar form form notice sharing",
                    0.15,
                    in_article=True,
                )
                + self._body()
            )
        trailing_boilerplate = self._some(
            "sharing sidebar form comments footer", 0.12, in_article=True
        )
        return self._part(
            "article", style, title + self._wrapped(body) + trailing_boilerplate
        )

    def _body(self) -> str:
        num_elements = round(12 ** self._random.random())
        tag = "div" if self._sometimes(0.15) else "p"
        if self._sometimes(0.25):
            return "".join(self._main(tag, 90) for _ in range(num_elements))
        template = "<div>{}</div>" if self._sometimes(0.06) else "{}"
        elements = (
            self._paragraph(tag) if self._sometimes(0.75) else self._insert(tag)
            for _ in range(num_elements)
        )
        return "".join(map(template.format, elements))

    def _paragraph(self, tag: str) -> str:
        if tag == "p" and self._sometimes(0.06):
            # Label some boilerplate phrases as article text, since wording alone does not imply boilerplate.
            phrase = self._pick(*self._pick(*BOILERPLATE_PHRASES.values()).split("|"))
            return self._pick("<p>{}</p>", "<p>{}</p>", "<p><b>{}</b></p>").format(
                _MAIN_TEXT_MARKER + phrase
            )
        if self._sometimes(0.75):
            return self._main(tag, 90, self._pick(1, 15, 15))
        if self._sometimes(0.4):
            return f"<{tag}>{self._main(self._pick('b', 'i', 'em', 'strong', 'span', 'font'), 60)}</{tag}>"
        inline_element = self._main(self._pick("a", "a", "b", "em", "span"), 6)
        return f"<{tag}>{self._text(40, 5)} {inline_element} {self._text(30)}</{tag}>"

    def _insert(self, tag: str) -> str:
        """Generate article content other than a plain paragraph, such as a heading, list or table."""
        item_range = range(self._random.randint(2, 4))
        match self._pick(
            "heading",
            "heading",
            "section",
            "section",
            "list",
            "quotation",
            "table",
            "figure",
            "terms",
        ):
            case "heading":
                return self._main(
                    self._pick("h2", "h2", "h3", "h4"), 8
                ) + self._paragraph(tag)
            case "section":
                paragraphs = self._wrapped(
                    "".join(self._paragraph(tag) for _ in item_range[1:])
                )
                heading = self._main(self._pick("h2", "h3"), 8)
                return "<{0}>{1}</{0}>".format(
                    self._pick("section", "div"), heading + paragraphs
                )
            case "list":
                return "<{0}>{1}</{0}>".format(
                    self._pick("ul", "ol"),
                    "".join(self._main("li", 20) for _ in item_range),
                )
            case "quotation":
                plain_quote = self._main(self._pick("blockquote", "pre"), 50)
                return self._pick(
                    plain_quote, f"<blockquote>{self._main('p', 50)}</blockquote>"
                )
            case "table":
                rows = (
                    f"<tr>{self._main(self._pick('td', 'th'), 3)}{self._main('td', 8)}"
                    for _ in item_range
                )
                return f"<table>{''.join(rows)}</table>"
            case "figure":
                return f"<figure>{self._main('figcaption', 15)}</figure>"
        return f"<dl>{self._main('dt', 3)}{self._main('dd', 20)}</dl>"

    def _some(self, sections: str, probability: float, in_article: bool = False) -> str:
        return "".join(
            self._furniture(section, in_article)
            for section in sections.split()
            if self._sometimes(probability)
        )

    def _furniture(self, section: str, in_article: bool) -> str:
        """Generate boilerplate identifiable by markup, wording or position outside the article, often by only one."""
        style = self._pick(*self._styles)
        use_stock_phrase = self._sometimes(0.45) or in_article and style == "opaque"
        phrase = (
            self._pick(*BOILERPLATE_PHRASES[section].split("|"))
            if use_stock_phrase
            else self._text(4)
        )
        heading = "<{0}>{1}</{0}>".format(self._pick("h2", "h3", "h4", "div"), phrase)
        if section == "comments":
            inner_html = (
                heading if use_stock_phrase or self._sometimes(0.4) else ""
            ) + self._comments(style)
        elif not use_stock_phrase and self._sometimes(
            0.15 if section == "menu" else 0.7
        ):
            max_words = 30 if style == "opaque" else 80
            template = self._pick("{}", "<p>{}</p>", "<p>{}</p><p>{}</p>")
            inner_html = self._pick("", "", heading) + template.format(
                self._text(max_words, 3), self._text(max_words, 3)
            )
        elif section == "form":
            inner_html = f"{heading}<label>{self._text(3)}</label><input><button>{self._text(2)}</button>"
        elif section == "header":
            site_name = self._pick(
                "<h1><a>{}</a></h1>", "<div><a>{}</a></div>", "<h1>{}</h1>"
            ).format(self._text(4))
            inner_html = site_name + (
                self._links(phrase, 2)
                if style == "opaque" or self._sometimes(0.6)
                else ""
            )
        elif section in ("menu", "sharing", "sidebar"):
            inner_html = (
                heading + self._links(self._text(10), 10)
                if section == "sidebar"
                else self._links(phrase, 2)
            )
        else:
            link = self._pick("", f"<a>{self._text(3)}</a>")
            inner_html = self._pick("<p>{}</p>", "{}", "<small>{}</small>").format(
                f"{phrase} {self._text(12)} {link}"
            )
            inner_html += (
                self._links(self._text(2), 2)
                if section == "footer" and self._sometimes(0.6)
                else ""
            )
        return self._part(section, style, self._wrapped(inner_html))

    def _links(self, first_text: str, max_words: int) -> str:
        texts = [
            first_text,
            *(self._text(max_words) for _ in range(self._random.randint(1, 5))),
        ]
        prefix, separator, suffix = self._pick(
            ("<ul><li>", "<li>", "</ul>"), ("", " | ", ""), ("<p>", "<p>", "</p>")
        )
        return prefix + separator.join(f"<a>{text}</a>" for text in texts) + suffix

    def _comments(self, style: str) -> str:
        tag = self._pick(
            "div", "div", "li", "article" if style == "semantic" else "div"
        )
        class_name = "" if style == "opaque" else self._pick("comment", "")
        author_template = self._pick(
            "<div><b>{}</b> says:</div>",
            "<div>{} wrote:</div>",
            "<b>{}</b>",
            "<a>{}</a>",
            "",
        )
        reply_link = self._pick("<a>Reply</a>", "", "")
        return "".join(
            f'<{tag} class="{class_name}">{author_template.format(self._text(2))}<p>{self._text(80, 4)}</p>{reply_link}</{tag}>'
            for _ in range(self._random.randint(1, 6))
        )

    def _part(self, section: str, style: str, inner_html: str) -> str:
        tag, class_names = PAGE_SECTIONS[section]
        attribute = f' {self._pick("class", "id")}="{self._pick(*class_names.split())}"'
        if style == "opaque":
            tag, attribute = "div", ""
        elif style == "named" or self._sometimes(
            0.7 if section in ("advert", "notice", "sharing") else 0.15
        ):
            tag = "div"
        elif section != "comments":
            tag = "main" if section == "article" and self._sometimes(0.15) else tag
            attribute = self._pick(attribute, "", "")
        return f"<{tag}{attribute}>{inner_html}</{tag}>"

    def _wrapped(self, inner_html: str) -> str:
        class_name = (
            "" if self._styles == ["opaque"] else self._pick(*NEUTRAL_CLASS_NAMES)
        )
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if self._sometimes(0.3)
            else inner_html
        )

    def _main(self, tag: str, max_words: int, min_words: int = 1) -> str:
        return f"<{tag}>{_MAIN_TEXT_MARKER}{self._text(max_words, min_words)}</{tag}>"

    def _text(self, max_words: int, min_words: int = 1) -> str:
        num_words = round(min_words * (max_words / min_words) ** self._random.random())
        start = self._random.randrange(len(self._words) - num_words)
        return escape(" ".join(self._words[start : start + num_words])) + (
            self._pick("", ".") if max_words > 12 else ""
        )

    def _pick(self, *options):
        return self._random.choice(options)

    def _sometimes(self, probability: float) -> bool:
        return self._random.random() < probability
