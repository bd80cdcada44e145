"""Synthetic HTML pages that embed the same article in different site layouts and boilerplate."""

from tests.llm.corpus import prose

ONE = prose(1, 70)
TWO = prose(2, 40)
THREE = prose(3, 55)
REMARK = prose(4, 45)
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport", "About")
)
OPENING = f"<p>{ONE}</p><p>Yes.</p>"
ENDING = f"<p>{TWO} <a href=x>a link</a></p><p>{THREE}</p>"
STORY = f"{OPENING}<h2>Part two</h2>{ENDING}"
EXPECTED_TEXT = f"The headline {ONE} Yes. Part two {TWO} a link {THREE}"

_HEADLINE = "<h1>The headline</h1>"
_NAV = f"<nav>{MENU}</nav>"
_FOOT = "<footer>© The site</footer>"
_THREAD = f"<li><b>Jo</b> wrote:<p>{REMARK}</p></li>" * 12
_TEASER = f"<article><h3><a href=x>Another story</a></h3><p>{REMARK}</p></article>"

PAGE_LAYOUTS = {
    "tags": f"""<header><h1>The site</h1><p>All the news</p></header><nav><ul>{MENU}</ul></nav>
        <main><article><header><h1>The headline</h1></header>{STORY}<footer>Filed as news</footer>
        <section id=comments><article><p>{REMARK}</p></article></section></article>
        <aside><p>{REMARK}</p></aside></main><footer><p>{REMARK}</p></footer>""",
    "names": f"""<body class="has-sidebar"><div class=cookieBanner>{REMARK}</div><ul>{MENU}</ul>
        <div class="content-sidebar-wrap"><div class="post"><div class="post-header">
        <h1>The headline</h1></div><div class="entry-content">{STORY}<div class="ad">{REMARK}</div>
        </div></div><div id="sidebar"><p>{REMARK}</p></div></div><div class="comment">
        <div class="content"><p>{REMARK}</p></div></div><div role=contentinfo>{REMARK}</div>""",
    "nameless": f"""<div class=a><ul>{MENU}</ul></div><div class=b>We use cookies on this site to
        improve it. <a href=x>Accept</a></div><div class=c><div class=d><h1>The headline</h1>{STORY}
        </div><div class=e><h3>Top</h3><ul>{MENU}</ul></div></div><div class=f><div><a href=u>Jo</a>
        <p>{REMARK}</p></div></div><div class=g>© 2020 The site. All rights reserved.</div>""",
    "table": f"""<table><tr><td><ul>{MENU}</ul><td><h1>The headline</h1>{STORY}
        <tr><td class=footer>© 2020 The site. All rights reserved.</table>""",
    "one form": f"""<form><nav>{MENU}</nav><div><h1>The headline</h1>{STORY}</div>
        <div hidden>{REMARK}</div><div class=newsletter>{REMARK}<button>Go</button></div></form>""",
    "topics as classes": f"""{_NAV}<article class="post category-social tag-ads has-comments">
        {_HEADLINE}{STORY}</article><ol class=comment-list>{_THREAD}</ol>{_FOOT}""",
    "deep header": f"""{_NAV}<article><div class=inner><header class=hero>{_HEADLINE}</header>
        <div>{STORY}</div></div></article>{_FOOT}""",
    "header in main": f"""<header><a href=/>The site</a>{_NAV}</header><main><header>{_HEADLINE}
        </header><div>{STORY}</div></main>{_FOOT}""",
    "inline furniture": f"""{_NAV}<article>{_HEADLINE}<p>{ONE}<span hidden>{REMARK}</span></p>
        <p>Yes.<span class=advert>Buy <span>it</span> now</span></p><h2>Part two<a href=#two
        style="display:none">Link</a></h2>{ENDING}<small class=copyright>{REMARK}</small>
        </article>{_FOOT}""",
    "names run together": f"""{_NAV}<div id=maincontent>{_HEADLINE}{STORY}<div class=adslot>
        <p>{REMARK}</p></div><ol class=commentlist>{_THREAD}</ol><div id=rightsidebar>
        <p>{REMARK}</p></div><div class=cookiebar><p>{REMARK}</p></div></div>{_FOOT}""",
    "more comments than story": f"""{_NAV}<div class="layout sidebar-right"><main>{_HEADLINE}{STORY}
        </main><aside>{REMARK}</aside></div><section id=comments><ul>{_THREAD}</ul></section>""",
    "form without h1": f"""<form>{_NAV}<div class=story><h2>The headline</h2>{STORY}</div>{_FOOT}
        </form>""",
    "teasers": f"""{_NAV}<main><article>{_HEADLINE}{STORY}</article><section><h2>Read on</h2>
        {_TEASER * 3}</section></main>{_FOOT}""",
    "site name as h1": f"""<div><h1><a href=/>The site</a></h1><ul>{MENU}</ul></div><div>
        <h2>The headline</h2>{STORY}</div><div><h3>About us</h3><p>{REMARK}</p></div>""",
    "sections": f"""{_NAV}<article>{_HEADLINE}<section>{OPENING}</section><aside>{REMARK}</aside>
        <section id=discussion><h2 id=related-work>Part two</h2>{ENDING}</section></article>""",
    "line breaks": f"""<ul>{MENU}</ul><div id=content>{_HEADLINE}{ONE}<br><br>Yes.<h2>Part two</h2>
        {TWO} <a href=x>a link</a><br><br>{THREE}</div>{_FOOT}""",
    "unclosed menu": f"<header><nav><ul>{MENU}<main><article>{_HEADLINE}{STORY}</article>{_FOOT}",
    "linked headline": f"""{_NAV}<article><h1><a href=/story>The headline</a></h1>{STORY}</article>
        {_FOOT}""",
    "nested articles": f"""{_NAV}<article>{_HEADLINE}{STORY}<section><article><p>{REMARK}</p>
        </article><article><p>{REMARK}</p></article></section></article>{_FOOT}""",
    "unnamed comments": f"""{_NAV}<main><article>{_HEADLINE}{STORY}</article><div><h3>12 thoughts
        </h3><ul>{_THREAD}</ul></div></main>{_FOOT}""",
    "landmark roles": f"""<div role=banner><a href=/>Site</a><p>News for all</p></div>
        <div role=navigation>{MENU}</div><div role=main><div role=article>{_HEADLINE}{STORY}</div>
        </div><div role=complementary><p>{REMARK}</p></div><div role=alertdialog>{REMARK}</div>""",
    "block and element classes": f"""<div class=site-header__inner>{MENU}</div><div class=c-article>
        <div class=c-article__header>{_HEADLINE}</div><div class=c-article__body>{STORY}</div>
        <div class=c-article__footer><p>{REMARK}</p></div></div>""",
    "utility classes": f"""<div class="flex p-4"><ul>{MENU}</ul></div><div class="grid gap-2">
        <div class="col-8 prose">{_HEADLINE}{STORY}</div><div class=col-4><h4>Newest</h4>
        <p>{REMARK}</p></div></div><div class="mt-8 text-sm"><p>© The site, 2020</p></div>""",
    "sidebar first": f"""<div id=wrapper><div id=leftnav>{MENU}</div><div id=sidebar><h2>About</h2>
        <p>{REMARK}</p></div><div id=primary>{_HEADLINE}{STORY}</div><div id=respond><h3>Leave a
        reply</h3><form><p>Your address stays private.</p><textarea></textarea></form></div>
        </div>""",
    "headline above article": f"""{_NAV}<main>{_HEADLINE}<article>{STORY}</article>
        <aside>{_TEASER}</aside></main>{_FOOT}""",
    "interrupted": f"""{_NAV}<article>{_HEADLINE}{OPENING}<div class=inline-promo><p>{REMARK}</p>
        </div><h2>Part two</h2><form><p>Get our letter every week</p></form>{ENDING}
        <div class=share-tools>Share this story</div></article>{_FOOT}""",
    "capitals": f"""<CENTER><A HREF=/>Home</A> | <A HREF=/x>News</A></CENTER><HR><H1>The headline
        </H1><P>{ONE}<P>Yes.<H2>Part two</H2><P>{TWO} <A HREF=x>a link</A><P>{THREE}
        <DIV CLASS=FOOTER>{REMARK}</DIV>""",
    "custom elements": f"""<site-header><p>News for all, every day of the week</p></site-header>
        <article>{_HEADLINE}{STORY}<ad-slot><p>{REMARK}</p></ad-slot></article>
        <comment-thread>{_THREAD}</comment-thread><cookie-notice>{REMARK}</cookie-notice>""",
    "article in a page article": f"""{_NAV}<article class=page><article class=item>{_HEADLINE}
        {STORY}</article><div id=disqus_thread><p>{REMARK}</p></div></article>{_FOOT}""",
    "alert above": f"""<div class="alert alert-info"><p>{REMARK}</p></div>{_NAV}
        <div class=container><div class=row><div class=col>{_HEADLINE}</div></div><div class=row>
        <div class=col>{STORY}</div></div></div><div class=gdpr><p>{REMARK}</p></div>{_FOOT}""",
}
