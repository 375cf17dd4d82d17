"""Articles in plain div elements, in several languages and scripts, with menus and comments around them."""

import pytest

from toxsurv.llm.html_text import page_text

# Made-up sentences; each is repeated to make a paragraph.
STORIES = {
    "en": ("The garden in spring", "The cat sat in the garden of the house and it was warm for all of them.", "It was late."),
    "ru": ("Сад весной", "Кошка сидела в саду возле дома, и всем было тепло в этот длинный весенний день.", "Было поздно."),
    "it": ("Il giardino", "Il gatto sedeva nel giardino della casa mentre tutti godevano del sole di primavera.", "Era tardi."),
    "pl": ("Ogród wiosną", "Kot siedział w ogrodzie przy domu, a wszystkim było ciepło tego długiego dnia.", "Było późno."),
    "zh": ("春天的花园", "猫坐在房子的花园里，大家都觉得很暖和，孩子们在树下玩了整整一个下午。", "天色已晚。"),
    "el": ("Ο κήπος", "Η γάτα καθόταν στον κήπο του σπιτιού και όλοι ένιωθαν ζεστά εκείνη την ημέρα.", "Ήταν αργά."),
    "ar": ("الحديقة", "جلست القطة في حديقة المنزل وكان الجو دافئا للجميع في ذلك اليوم الربيعي الطويل.", "كان الوقت متأخرا."),
}


@pytest.mark.parametrize("lang", STORIES)
@pytest.mark.parametrize("tag", ["div", "article"])
def test_article_in_any_language(lang, tag):
    title, sentence, end = STORIES[lang]
    story = " ".join([sentence] * 5)
    menu = "".join(f"<li><a href=/{i}>{title} {i}</a></li>" for i in range(8))
    page = (f"<html><head><title>{title}</title></head><body><ul>{menu}</ul><{tag} class=story><h1>{title}</h1><p>{story}</p><p>{story}</p><p>{end}</p></{tag}>"
            f"<div class='comments'><p>{story}</p></div><div><a href=/x>{story[:60]}</a></div></body></html>")
    assert page_text(page) == "\n".join([title, story, story, end])


def test_short_page():
    assert page_text("<body><h1>News</h1><p>The shop is closed today.</p></body>") == "News\nThe shop is closed today."
    assert page_text("<body><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></body>") == ""
