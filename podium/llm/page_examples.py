"""Invented pages with labelled blocks, from which the block labeller learns.

Every page is made of random words and of layouts common on the web.
"""

from __future__ import annotations

import random

MAIN = [
    "<article>{}</article>", "<main><article>{}</article></main>", "<main>{}</main>", '<div id="content">{}</div>', '<div class="post-content">{}</div>',
    '<div class="article-body">{}</div>', '<section class="entry-content">{}</section>', '<div class="story"><div class="text">{}</div></div>', "{}",
]
BESIDE = [
    "<nav><ul>{links}</ul></nav>", '<div class="menu"><ul>{links}</ul></div>', '<ul id="navigation">{links}</ul>', '<div class="breadcrumbs">{links}</div>',
    "<header>{short}</header>", '<div id="header"><p>{short}</p></div>', '<header><h2>{short}</h2><nav><ul>{links}</ul></nav></header>',
    "<footer>{legal}</footer>", '<div class="footer"><p>{legal}</p></div>', "<footer><p>{text}</p><ul>{links}</ul></footer>", "<footer>{text}</footer>",
    '<aside>{text}</aside>', '<aside class="sidebar"><h3>{short}</h3><ul>{links}</ul></aside>', '<div class="sidebar"><p>{text}</p></div>',
    '<div class="ad">{text}</div>', '<div class="ads"><p>{text}</p></div>', '<div class="advert">{text}</div>', '<div class="advertisement"><p>{text}</p></div>',
    '<div class="sponsored promo"><a href="/x">{text}</a></div>', '<div id="banner">{text}</div>',
    '<div class="notice">{text}</div>', '<div class="cookie-notice"><p>{cookie}</p><button>{short}</button></div>', '<div id="cookie-banner">{cookie}</div>',
    '<div class="alert" role="alert">{text}</div>', '<div class="popup modal"><p>{text}</p></div>',
    "<form><label>{short}</label><input name=q><button>{short}</button></form>", '<form class="login"><p>{short}</p><p>{text}</p></form>',
    '<div class="newsletter"><form><p>{text}</p><button>{short}</button></form></div>',
    '<section class="comments"><h3>{short}</h3>{remarks}</section>', '<div id="comments">{remarks}</div>', '<ol class="comment-list"><li>{remarks}</li></ol>',
    '<div class="related"><h3>{short}</h3><ul>{links}</ul></div>', '<div class="share social">{links}</div>',
]
LEGAL = "copyright all rights reserved privacy terms imprint contact".split()
COOKIE = "we use cookies to improve this site accept consent settings privacy policy".split()
SYLLABLES = "the an ing er on re ti en at ou le de la que es un der die sch ein ge ver ció os ar né eau pre ma to li ka bo su".split()


class PageWriter:
    """Writes random pages. ``page`` returns the HTML and its blocks' texts, each with whether it is main text."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        length = int(least * (most / least) ** self.draw.random())
        words = ["".join(self.draw.choices(SYLLABLES, k=self.draw.randint(1, 4))) for _ in range(length)]
        return " ".join(words).capitalize() + self.draw.choice(["", ".", ".", "?"])

    def beside(self) -> str:
        draw = self.draw
        link = lambda: f'<a href="/{draw.randint(1, 99)}">{self.words(1, 3)}</a>'
        return draw.choice(BESIDE).format(
            links="".join(f"<li>{link()}</li>" for _ in range(draw.randint(2, 8))), short=self.words(1, 4), text=self.words(2, 40),
            legal="&copy; " + " ".join(draw.sample(LEGAL, 4)) + " " + self.words(1, 8), cookie=" ".join(draw.sample(COOKIE, 7)),
            remarks="".join(f"<div><p>{self.words(2, 50)}</p></div>" for _ in range(draw.randint(1, 4))),
        )

    def article(self) -> str:
        draw = self.draw
        tags = [*["p"] * 12, "h2", "blockquote", "pre", "li", "h3"]
        parts = [f"<h1>{self.words(1, 12)}</h1>"] if draw.random() < 0.8 else []
        for _ in range(draw.randint(1, 12)):
            tag = draw.choice(tags)
            text = self.words(1, 200 if tag == "p" else 20)
            parts.append(f"<ul><li>{text}</li></ul>" if tag == "li" else f"<{tag}>{text}</{tag}>")
        return "".join(parts)

    def page(self) -> tuple[str, list[bool]]:
        from podium.llm.html_blocks import leaf_blocks

        draw = self.draw
        before, after = ([self.beside() for _ in range(draw.randint(0, 4))] for _ in range(2))
        body, inner = self.article(), [self.beside()] if draw.random() < 0.2 else []
        main = draw.choice(MAIN)
        title = f"<head><title>{self.words(1, 9)}</title></head>"
        parts = [(title, False), *[(b, False) for b in before], (body, True), *[(b, False) for b in inner], *[(b, False) for b in after]]
        labels = [label for part, label in parts for _ in leaf_blocks(part)]
        return f"<html>{title}<body>{''.join(before)}{main.format(body + ''.join(inner))}{''.join(after)}</body></html>", labels
