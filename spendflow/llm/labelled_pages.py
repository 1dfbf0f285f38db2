"""Made-up web pages whose blocks are labelled as article text or not, to train the extractor.

Pages differ in layout, in the names that templates give to their parts, and in
malformed markup.  The words are invented, so only structure can be learnt.
"""

from __future__ import annotations

import random

#: Ways to mark up each part of a page: opening tag, then how its blocks look.
CONTENT = ["<article>", "<main>", '<div class="article-body">', '<div class="post-content">', '<div id="content">', "<main><article>",
           '<section class="entry">', '<div class="story text">', "<div>"]
MENUS = ["<nav>", '<div class="menu">', '<ul class="navigation">', '<div id="navbar">', '<nav class="breadcrumb">', '<div role="navigation">']
HEADERS = ["<header>", '<div class="header">', '<div id="masthead">', '<header class="site-header">']
FOOTERS = ["<footer>", '<div class="footer">', '<div id="footer">', '<footer class="site-footer">', '<div class="copyright">']
ASIDES = ["<aside>", '<div class="sidebar">', '<div class="related posts">', '<aside class="widget">', '<div class="share social">',
          '<div class="newsletter subscribe">']
NOTICES = ['<div class="cookie-notice">', '<div class="cookie banner">', '<div id="consent">', '<div class="notice">', '<div role="alert">',
           '<div class="popup modal">']
ADVERTS = ['<div class="ad">', '<div class="advert">', '<div class="sponsored">', '<aside class="ads promo">', '<div id="banner-ad">',
           '<div class="advertisement">']
FORMS = ["<form>", '<form class="search">', '<form id="login">', '<form class="comment-form">']
COMMENTS = ['<div class="comments">', '<section id="comments">', '<div class="comment-list">', '<ol class="comments reader">',
            '<section class="discussion replies">']


def words(r: random.Random, low: int, high: int) -> str:
    text = " ".join("".join(r.choices("abdeilmnoprstu", k=r.randint(2, 9))) for _ in range(r.randint(low, high)))
    return text.capitalize() + r.choice(["", ".", ".", "."])


def part(r: random.Random, opening: str, blocks: list[str]) -> str:
    """``blocks`` within the element or elements of ``opening``."""
    tags = [t.split()[0].strip("<>") for t in opening.replace("><", "> <").split(" <")]
    return opening + "".join(blocks) + "".join(f"</{t}>" for t in reversed(tags))


def page(r: random.Random) -> tuple[str, set[str]]:
    """A page and the texts of its article blocks."""
    article: set[str] = set()

    def own(low: int, high: int) -> str:
        text = words(r, low, high)
        article.add(text)
        return text

    def links(n: int) -> list[str]:
        return [f'<li><a href="/{i}">{words(r, 1, 3)}</a></li>' for i in range(n)]

    def prose(n: int, low: int = 3, high: int = 25) -> list[str]:
        return [f"<p>{words(r, low, high)}</p>" for _ in range(n)]

    body = [f"<h1>{own(2, 12)}</h1>"] if r.random() < 0.9 else []
    for _ in range(r.randint(1, 12)):
        kind = r.random()
        if kind < 0.08:
            body.append(f"<h2>{own(1, 6)}</h2>")
        elif kind < 0.16:
            body.append("<ul>" + "".join(f"<li>{own(1, 12)}</li>" for _ in range(r.randint(2, 5))) + "</ul>")
        elif kind < 0.22:
            body.append(f"<blockquote>{own(4, 25)}</blockquote>")
        elif kind < 0.3:
            body.append(f"<p><b>{own(1, 30)}<br>")  # left open
        else:
            body.append(f"<p>{own(1, 60)}</p>")
        if r.random() < 0.06:
            body.append(part(r, r.choice(ADVERTS + ASIDES), prose(1)))
    parts = []
    if r.random() < 0.3:
        parts.append(part(r, r.choice(NOTICES), prose(1) + [f"<button>{words(r, 1, 2)}</button>"]))
    if r.random() < 0.5:
        parts.append(part(r, r.choice(HEADERS), [f"<div>{words(r, 1, 5)}</div>"] + links(r.randint(0, 3))))
    if r.random() < 0.8:
        parts.append(part(r, r.choice(MENUS), links(r.randint(2, 9))))
    if r.random() < 0.4:
        parts.append(part(r, r.choice(ADVERTS), [words(r, 2, 20)]))
    parts.append(part(r, r.choice(CONTENT), body))
    if r.random() < 0.3:
        parts.append(part(r, r.choice(COMMENTS), prose(r.randint(1, 5), 2, 40)))
    if r.random() < 0.3:
        parts.append(part(r, r.choice(FORMS), [f"<label>{words(r, 1, 3)}</label>", f"<p>{words(r, 1, 6)}</p>"]))
    if r.random() < 0.4:
        parts.append(part(r, r.choice(ASIDES), prose(r.randint(0, 2)) + links(r.randint(1, 6))))
    if r.random() < 0.8:
        parts.append(part(r, r.choice(FOOTERS), [words(r, 2, 15)] + links(r.randint(0, 4))))
    return "<html><head><title>x</title></head><body>" + "".join(parts) + "</body></html>", article


def labelled(pages: int, seed: int = 7) -> list[tuple[str, set[str]]]:
    r = random.Random(seed)
    return [page(r) for _ in range(pages)]
