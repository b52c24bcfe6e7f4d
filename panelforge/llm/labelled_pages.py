"""Small web pages, made up for training, whose elements say whether their text is the article's.

``data-keep`` is ``1`` or ``0`` and holds for the element and all below it, until another one.
"""

_LONG = ("When the river rose in early spring, the people of the valley moved their boats to higher ground, and they "
         "waited for two days. The water, they said, had not been that high since the old bridge was built.")
_MORE = ("Later that year the council voted to raise the banks; the work began in autumn, and it took longer than planned. "
         "Nobody was surprised, but most were glad that it had been done at all.")
_OFFER = ("Our sponsor has new boats, and they will not last. Order yours today: the first hundred buyers get two oars, a rope "
          "and a cover, free of charge. Terms apply; see the shop for the full list of them.")
_REPLY = ("I do not agree with this at all, as the old bridge was better in every way. My father helped to build it, and he "
          "always said that it would outlast the new one. Time will tell who is right.")
_MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul>'

LABELLED_PAGES = [
    f'<html><body data-keep="0"><nav>{_MENU}</nav><div class="ad">Buy two boats for the price of one.</div>'
    f'<article data-keep="1"><h1>High water</h1><p>{_LONG}</p><p>{_MORE}</p><p>So it went.</p></article>'
    f'<footer>&copy; Valley News. All rights reserved.</footer></body></html>',
    f'<html><body data-keep="0"><header class="site-header"><a href="/">Valley News</a>{_MENU}</header>'
    f'<main data-keep="1"><h1>The bridge</h1><p>{_LONG}</p><h2>After the flood</h2><p>{_MORE}</p>'
    f'<ul><li>Two boats were lost.</li><li>Nobody was hurt, and all houses stood.</li></ul></main>'
    f'<aside class="sidebar"><h3>Most read</h3><ul><li><a href="/a">Ten facts about rain</a></li></ul></aside><footer><p>Contact us</p></footer></body></html>',
    f'<html><body data-keep="0"><div id="cookie-notice" class="cookie banner notice">We use cookies. By reading on you agree to that.</div>'
    f'<div id="menu" class="menu nav">{_MENU}</div><div id="content" class="content"><div class="post entry" data-keep="1"><h2>Boats</h2>'
    f'<p>{_LONG}</p><blockquote><p>It was the longest night, she said.</p></blockquote><p>{_MORE}</p></div>'
    f'<div id="comments" class="comments"><h3>Comments</h3><div class="comment"><p>I was there, and it was just as you say. Thank you for this!</p></div>'
    f'<form><label>Your name</label><p>Write a comment</p></form></div></div><div id="footer" class="footer">Imprint</div></body></html>',
    f'<html><body data-keep="0"><div class="page"><header><h1>Valley News</h1></header><article data-keep="1"><h1>Rain</h1><p>{_MORE}</p>'
    f'<aside class="related" data-keep="0"><p>Read also: <a href="/b">how the bridge was built, and why it still stands</a></p></aside>'
    f'<p>{_LONG}</p><div class="advert promo" data-keep="0"><p>Our sponsor has new boats. Order yours today, they will not last.</p></div><p>{_LONG}</p>'
    f'<section><h2>Costs</h2><table><tr><td>Banks</td><td>Two years</td></tr></table><p>{_MORE}</p></section>'
    f'<section class="comments" data-keep="0"><h2>Reader comments</h2><p>I do not agree with this, as the old bridge was better in every way.</p></section>'
    f'</article></div><footer>{_MENU}</footer></body></html>',
    f'<html><body data-keep="0"><div class="top navigation">{_MENU}</div><div class="share social"><a href="/s">Share</a></div>'
    f'<div class="article body text" data-keep="1"><p>{_LONG}</p><p>{_MORE}</p><pre>level 3 at noon</pre><div><p>{_LONG}</p></div></div>'
    f'<div class="newsletter subscribe"><p>Get our letter every week, free of charge.</p><form><p>Your address</p></form></div></body></html>',
    f'<html><body data-keep="1"><h1>Notes on the flood</h1><p>{_LONG}</p><p>{_MORE}</p><p>{_LONG}</p><nav data-keep="0">{_MENU}</nav>'
    f'<footer data-keep="0"><p>Written by the valley school.</p></footer></body></html>',
    f'<html><body data-keep="0"><nav>{_MENU}</nav><div data-keep="1"><p>{_LONG}</p><p>Yes.</p><p>{_MORE}</p><ol><li>{_MORE}</li></ol></div>'
    f'<div><a href="/1">Next page</a> <a href="/2">Last page</a></div></body></html>',
    f'<html><body data-keep="0"><div class="ad">{_OFFER}</div><article data-keep="1"><h1>A long night</h1><p>{_LONG}</p><p>{_MORE}</p><p>{_LONG}</p><p>{_MORE}</p>'
    f'<p>{_LONG}</p><ul><li>{_MORE}</li><li>Sand, rope and oars.</li><li>Two lamps.</li></ul></article><div class="ads banner"><p>{_OFFER}</p></div>'
    f'<div class="comments"><div class="comment"><p>{_REPLY}</p></div><div class="comment"><p>{_REPLY}</p></div></div><footer><p>{_OFFER}</p></footer></body></html>',
    f'<html><body data-keep="0"><header><p>{_OFFER}</p></header><nav>{_MENU}<p>News</p></nav><aside><h2>Partners</h2><p>{_OFFER}</p><p>{_REPLY}</p></aside>'
    f'<main data-keep="1"><article><header><h1>New banks</h1><p>A report from the valley.</p></header><section><h2>Plans</h2><p>{_LONG}</p><p>{_MORE}</p></section>'
    f'<section><h2>Costs</h2><p>{_MORE}</p><ol><li>Banks</li><li>Bridge</li></ol><p>{_LONG}</p></section></article></main>'
    f'<section id="comments" class="comments"><h2>Reader comments</h2><ol><li><p>{_REPLY}</p></li><li><p>{_REPLY}</p></li></ol></section>'
    f'<form><h3>Write to us</h3><p>{_REPLY}</p></form><footer><div>{_OFFER}</div></footer></body></html>',
    f'<html><body data-keep="0"><div class="notice"><p>{_OFFER}</p></div><div class="cookie consent"><p>{_REPLY}</p></div><div class="sidebar widget"><p>{_OFFER}</p></div>'
    f'<div class="content main" data-keep="1"><h1>Rain again</h1><p>{_LONG}</p><p>{_MORE}</p><div><p>{_LONG}</p></div><p>{_MORE}</p>'
    f'<div class="ad advertisement sponsored" data-keep="0"><p>{_OFFER}</p></div><p>{_LONG}</p><dl><dt>Bank</dt><dd>{_MORE}</dd></dl></div>'
    f'<div class="footer copyright"><p>{_OFFER}</p></div></body></html>',
    f'<html><body data-keep="0"><header>{_MENU}</header><article data-keep="1"><h1>The new bridge</h1><p>{_LONG}</p><p>{_MORE}</p><p>{_LONG}</p><p>Not all agreed.</p></article>'
    f'<section class="comments"><article class="comment"><p>{_REPLY}</p></article></section><footer><p>{_OFFER}</p></footer></body></html>',
    f'<html><body data-keep="1"><article><h1>Spring</h1><p>{_LONG}</p><p>{_MORE}</p></article><article><h1>Autumn</h1><p>{_MORE}</p><p><a href="/c">All that the council said that year</a></p></article></body></html>',
]
