"""Small labelled pages, invented to train the main-text model.

``data-main="yes"`` marks an element as main text and ``"no"`` as page furniture;
what is inside inherits the mark.  Unmarked elements are furniture.
"""

_LONG = ("The harbour was quiet that morning, and the boats had not yet left for the day. "
         "Most of the crews were still asleep when the first light came over the hills.")
_MID = "Nobody on the quay expected the ferry to arrive before noon."
_SHORT = "It did."

PAGES = (
    f"""<html><body><header class="site-header"><a href="/" class="logo">Harbour News</a><nav class="menu"><ul><li><a href="/a">Home</a></li>
    <li><a href="/b">World</a></li><li><a href="/c">Sport</a></li></ul></nav></header><main><article data-main="yes"><h1>Morning at the harbour</h1>
    <p>{_LONG}</p><p>{_SHORT}</p><p>{_MID}</p><blockquote><p>{_MID}</p></blockquote><p>{_LONG} <a href="/x">More</a></p></article>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Storm warning</a></li><li><a href="/2">Fish prices</a></li></ul></aside></main>
    <footer><p>&copy; Harbour News. All rights reserved.</p><p>{_MID}</p><a href="/imprint">Imprint</a></footer></body></html>""",
    f"""<html><body><div id="header"><div class="logo">The Quay</div><div id="search"><form action="/s"><label>Search</label><button>Go</button></form></div></div>
    <div id="nav" class="navigation navbar"><a href="/">Start</a> | <a href="/t">Topics</a></div><div class="ad advert">{_MID}</div>
    <div id="content" class="content" data-main="yes"><h2>Ferries</h2><p>{_LONG}</p><ul><li>Two ferries at dawn</li><li>{_MID}</li></ul><p>{_SHORT}</p>
    <table><tr><th>Ship</th><th>Time</th></tr><tr><td>Anna</td><td>Nine</td></tr></table><p>{_MID}</p></div>
    <div class="comments" id="comments"><h3>3 comments</h3><div class="comment"><p class="author">Jo</p><p>{_LONG}</p></div><div class="comment"><p>{_MID}</p></div></div>
    <div id="footer" class="footer">{_MID} <a href="/c">Contact</a></div></body></html>""",
    f"""<html><body><div class="cookie-notice cookie banner notice" role="alert"><p>We use cookies to improve this site. {_MID}</p><button>Accept</button></div>
    <nav class="breadcrumb"><a href="/">Home</a> &gt; <a href="/n">News</a></nav><div class="post entry" data-main="yes"><h1>Boats</h1>
    <div class="entry-content post-content body"><p>{_MID}</p><p>{_LONG}</p><pre>nine knots</pre><h3>Later</h3><p>{_SHORT}</p><figure><figcaption>{_MID}</figcaption></figure></div></div>
    <div class="share social"><a href="/f">Share</a><a href="/m">Mail</a></div><div class="related recommended"><h4>Read next</h4><p><a href="/3">{_MID}</a></p></div>
    <form class="newsletter subscribe signup"><p>Get our letter every week. {_MID}</p><input><button>Sign up</button></form>
    <section class="comments"><ol><li class="comment reply"><p>{_LONG}</p></li></ol><form class="comment-form"><label>Your comment</label></form></section></body></html>""",
    f"""<html><body><header><h2>Coast weekly</h2><p>{_MID}</p></header><div class="notice alert"><p>{_LONG}</p></div><main class="main" data-main="yes">
    <section class="text"><h1>Tides</h1><p>{_LONG}</p><p>{_LONG}</p></section><section><h2>Winds</h2><p>{_SHORT}</p><div><p>{_MID}</p></div></section>
    <div class="ads sponsored promo" data-main="no"><p>{_LONG}</p></div><p>{_LONG}</p><aside data-main="no"><p>{_LONG}</p></aside></main>
    <div class="widget sidebar"><p>{_MID}</p></div><footer class="site-footer"><div>{_LONG}</div></footer></body></html>""",
    f"""<html><body><ul class="menu nav"><li><a href="/">Home</a></li><li><a href="/a">About</a></li></ul><div class="ad">{_LONG}</div><div class="advertisement banner">{_MID}</div>
    <article class="article story" data-main="yes"><header><h1>Nets</h1><p class="lead">{_MID}</p></header><p>{_SHORT}</p><p>{_SHORT}</p><p>{_LONG}</p>
    <nav class="toc" data-main="no"><ul><li><a href="#1">Part one</a></li></ul></nav><form data-main="no"><p>{_MID}</p></form>
    <section class="comments discussion" data-main="no"><p>{_LONG}</p></section><footer data-main="no"><p>{_MID}</p></footer></article>
    <aside class="aside right"><div><p>{_LONG}</p></div></aside><div class="disclaimer copyright legal"><p>{_LONG}</p></div><div class="popup modal"><p>{_MID}</p></div></body></html>""",
    f"""<html><body><div id="wrapper" class="container page"><div id="top" class="topbar header"><a href="/l">Log in</a></div><div class="row"><div class="column" data-main="yes"><h1>Lights</h1><p>{_LONG}</p>
    <p>{_MID}</p><dl><dt>Buoy</dt><dd>{_SHORT}</dd></dl></div><div class="column sidebar"><h4>Tags</h4><a href="/t">sea</a></div></div><div class="pagination pager"><a href="/2">Next</a></div>
    <div class="footer"><p>{_MID}</p></div></div></body></html>""",
    f"""<html><body><article data-main="yes"><h1>Knots</h1><p>{_LONG}</p><ul><li>{_MID}</li><li>Bowline</li><li>{_LONG}</li></ul><ol><li>{_MID}</li></ol>
    <div class="ad sponsored" data-main="no"><p>{_MID}</p></div><aside data-main="no"><p>{_MID}</p></aside><p>{_MID}</p><form data-main="no"><p>{_LONG}</p></form>
    <div class="ads" data-main="no"><p>{_LONG}</p></div><div class="newsletter" data-main="no"><p>{_MID}</p></div><footer data-main="no"><p>{_MID}</p></footer></article>
    <footer><p>{_MID}</p></footer></body></html>""",
    f"""<html><body data-main="yes">{_LONG}<br>{_SHORT}</body></html>""",
    f"""<html><body data-main="yes"><p>{_SHORT}</p></body></html>""",
    f"""<html><body data-main="yes"><h1>Ropes</h1>{_MID}<div class="comments" data-main="no"><p>{_LONG}</p></div></body></html>""",
    f"""<html><body><p data-main="yes">{_LONG}</p><p data-main="yes">{_SHORT}</p><div data-main="yes">{_MID}</div><p data-main="yes">{_LONG}</p></body></html>""",
)
