"""Small web pages, made up for training, on which main content is marked.

``data-main="yes"`` marks an element and all below it as main content, ``data-main="no"`` takes an
element out again. Wording is placeholder text; what counts is structure, names and lengths.
"""

LONG = ("The council met on Tuesday to discuss the new water line, and after three hours of debate the "
        "members agreed on a plan that will bring the pipes to the northern quarter before winter. ") * 2
SHORT = "The plan was agreed on Tuesday."
WORD = "Results."
MENU = '<ul><li><a href="/a">Home</a></li><li><a href="/b">World news</a></li><li><a href="/c">Contact</a></li></ul>'
LINKS = '<a href="/1">Ten more stories you may like</a> <a href="/2">Most read today</a>'

PAGES = [
    f'''<body><header><h1>Daily Paper</h1><nav>{MENU}</nav></header><div class="cookie-notice"><p>We use cookies to
    improve this site. By going on you accept them and our privacy notice.</p><button>Accept</button></div>
    <article data-main="yes"><h1>Water for the north</h1><p>{LONG}</p><p>{SHORT}</p><div class="ad" data-main="no">Buy now, pay later.</div>
    <p>{LONG}</p><p>{WORD}</p><h2>Next steps</h2><p>{LONG}</p><blockquote><p>{SHORT}</p></blockquote></article>
    <aside class="sidebar"><h3>Related</h3>{MENU}<p>{SHORT}</p></aside>
    <section class="comments" id="comments"><h3>Comments</h3><div class="comment"><p>{SHORT}</p></div><div class="comment"><p>{LONG}</p></div>
    <form class="reply"><label>Your name</label><textarea></textarea><p>Be kind when you write.</p></form></section><footer><p>Copyright, all rights reserved.</p>{LINKS}</footer></body>''',
    f'''<body><div id="top" class="menu">{MENU}</div><div class="ad">{SHORT}</div><div class="ad"><p>{WORD}</p></div><div id="content"><div class="post-content" data-main="yes"><h2>My garden</h2>
    <p>{SHORT}</p><p>{LONG}</p><ul><li>Beans</li><li>Peas, two rows of them</li></ul><p>{LONG}</p>{SHORT}<br>{SHORT}</div>
    <div class="share-buttons">{LINKS}</div><div class="comment-list"><ol><li class="comment"><p>{LONG}</p></li><li class="comment"><p>{WORD}</p></li></ol></div></div>
    <div id="sidebar" class="widget-area"><div class="widget"><h4>Archive</h4>{MENU}</div><div class="widget newsletter"><form><p>Sign up for our letter.</p><input></form></div></div>
    <div id="footer"><p>{SHORT}</p></div></body>''',
    f'''<body><nav class="toc">{MENU}</nav><div class="alert banner"><p>{SHORT}</p></div><main data-main="yes"><h1>Install guide</h1><p>{SHORT}</p><pre>make install</pre>
    <h2>Options</h2><table><tr><th>Name</th><th>Use</th></tr><tr><td>-v</td><td>{SHORT}</td></tr></table><p>{LONG}</p>
    <nav class="pager" data-main="no"><a href="/p">Previous page</a> <a href="/n">Next page</a></nav></main><footer>{MENU}</footer></body>''',
    f'''<body><header class="site-header"><p>{SHORT}</p></header><div class="ad">{LONG}</div><article data-main="yes"><h1>{SHORT}</h1><p>{WORD}</p></article>
    <footer>&copy; example.com {SHORT}</footer></body>''',
    f'''<body><nav>{MENU}</nav><div class="promo">{SHORT}</div><article data-main="yes"><h1>{WORD}</h1><p>{SHORT}</p><p>{WORD}</p><p>{LONG}</p>
    <aside class="related" data-main="no"><h3>Read more</h3>{LINKS}<p>{SHORT}</p></aside><form class="newsletter" data-main="no"><p>{SHORT}</p></form>
    <p>{SHORT}</p><section class="reader-comments" data-main="no"><h2>Comments</h2><p>{LONG}</p><p>{SHORT}</p></section></article><footer>{SHORT}</footer></body>''',
    f'''<body><div class="navigation">{MENU}</div><div class="popup modal"><p>{LONG}</p></div><div class="article-body" data-main="yes"><h1>{SHORT}</h1><div class="text"><p>{LONG}</p>
    <p>{SHORT}</p></div><figure><figcaption>{SHORT}</figcaption></figure><section><h2>{WORD}</h2><p>{LONG}</p></section></div>
    <div class="sponsored advert"><p>{LONG}</p></div><div class="disqus comments"><p>{LONG}</p></div><div class="footer-links">{LINKS}</div></body>''',
    f'''<body><nav>{MENU}</nav><article data-main="yes"><h1>{SHORT}</h1><p>{LONG}</p><ul><li>{SHORT}</li><li>{WORD}</li></ul><p>{LONG}</p>
    <div class="comments" data-main="no"><h3>Comments</h3><div class="comment"><p>{LONG}</p><p>{SHORT}</p></div><div class="comment"><p>{LONG}</p></div></div>
    <div class="ad" data-main="no"><p>{SHORT}</p></div></article><div class="comments"><p>{LONG}</p></div></body>''',
    f'''<body><div class="content"><div class="story" data-main="yes"><h1>{WORD}</h1><ol><li>{LONG}</li><li>{SHORT}</li><li>{SHORT}</li></ol><p>{LONG}</p>
    <section id="reader-comments" data-main="no"><p>{LONG}</p><p>{WORD}</p><p>{LONG}</p></section><div class="notice cookie" data-main="no"><p>{LONG}</p></div>
    <div class="sidebar" data-main="no"><p>{SHORT}</p>{MENU}</div></div></div></body>''',
    f'''<h1 data-main="yes">{SHORT}</h1><p data-main="yes">{LONG}</p><p data-main="yes">{SHORT}</p><p data-main="yes">{LONG}</p><p data-main="yes">{LONG}</p>''',
    f'''<body><div class="topbar">{MENU}</div><div class="page"><div class="entry" data-main="yes"><h2>{SHORT}</h2><p>{LONG}</p><p>{WORD}</p></div>
    <div class="comments-area"><p>{SHORT}</p><p>{LONG}</p></div></div><div class="sidebar"><p>{SHORT}</p></div><form><p>{WORD}</p></form></body>''',
    f'''<body><div><div><a href="/">{WORD}</a></div><div data-main="yes"><h1>{WORD}</h1><p>{LONG}</p><p>{SHORT}</p><p>{LONG}</p></div></div></body>''',
    f'''<nav><a href="/">{WORD}</a></nav><article data-main="yes"><h1>{WORD}</h1><p>{SHORT}</p><p>{WORD}</p>
    <div class="comments" data-main="no"><p>{SHORT}</p></div></article><footer>{WORD}</footer>''',
    f'''<body><article data-main="yes"><h1>{SHORT}</h1><p>{LONG}</p><div class="comment" data-main="no"><p>{SHORT}</p></div><aside data-main="no"><p>{SHORT}</p></aside>
    <div class="notice" data-main="no"><p>{SHORT}</p></div><form data-main="no"><p>{SHORT}</p></form><div class="advert" data-main="no"><p>{SHORT}</p></div><p>{SHORT}</p></article></body>''',
]
