"""Features for the DOM node classifier, vectorised over batches of pages."""

import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from panelcast.llm.arrays import lengths_to_offsets, run_offsets
from panelcast.llm.html.dom import Node

# Bytes of HTML per batch. Features for dense markup take on the order of 100x the input size.
SLICE_BYTES = 1 << 19

# Keywords commonly used in tags, classes, ids and roles to identify page sections.
CONTENT_CUES = {
    "article": "article articlebody blogpost entry hentry post prose story",
    "content": "body content copy main maincontent primary text",
}
BOILERPLATE_CUES = {
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navi navigation pager "
    "pagination skip tabs toc toolbar topbar topnav",
    "header": "banner brand head header logo masthead",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary rail secondary side sidebar widget widgets",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice "
    "notification overlay paywall popup privacy",
    "advert": "ad adbox ads adsbygoogle adsense adslot adv advert advertisement advertising "
    "promo promoted promotion sponsor sponsored",
    "form": "form login newsletter search signin signup subscribe subscription",
    "comment": "comment commentlist comments discussion disqus feedback replies reply respond "
    "responses thread",
    "related": "more popular recommendations recommended related share sharing social teaser "
    "trending",
    "meta": "author byline categories date meta tags timestamp",
}
_CUES = CONTENT_CUES | BOILERPLATE_CUES
_CUE_BITS = {
    word: 1 << bit for bit, words in enumerate(_CUES.values()) for word in words.split()
}
# Names such as "has-sidebar" and "menu-open" describe page state rather than an element's role.
_STATE = re.compile(
    r"\b(?:has|no|with|without)[-_]\S+|\b[a-z]++[-_](?:open|closed|enabled)\b"
)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_TAG_GROUPS = {
    "text": "#text",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "item": "dd dt li",
    "list": "dl menu ol ul",
    "cell": "caption td th",
    "table": "table tbody tfoot thead tr",
    "quote": "blockquote figcaption figure pre",
    "article": "article",
    "main": "main",
    "landmark": "aside dialog footer form header nav search",
}
_TAG_TO_GROUP = {
    tag: group
    for group, tags in enumerate(_TAG_GROUPS.values())
    for tag in tags.split()
}
_NONE = 99


class Forest:
    """The DOM trees of several pages, flattened into arrays. Parents precede their children."""

    def __init__(self, pages: Sequence[list[Node]]):
        self.nodes = [node for page in pages for node in page]
        self.offsets = lengths_to_offsets(list(map(len, pages)))
        self.index = np.arange(len(self.nodes))
        self.root = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        # A root is its own parent.
        self.parent = self.root + np.maximum(self.of_nodes(lambda node: node.parent), 0)
        depths = [0] * len(self.nodes)
        for child, parent in enumerate(self.parent.tolist()):
            depths[child] = depths[parent] + (child != parent)
        self.depth = np.array(depths)
        by_depth = np.argsort(self.depth, kind="stable")
        self.levels = np.split(by_depth, run_offsets(self.depth[by_depth])[1:-1])[1:]
        self.own_chars = self.of_nodes(lambda node: len(node.text))
        self.chars = self.below(self.own_chars)

    def of_nodes(self, func) -> np.ndarray:
        return np.fromiter(map(func, self.nodes), np.int64, len(self.nodes))

    def below(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate values over each node's subtree."""
        totals = values.astype(np.float64)
        for level in reversed(self.levels):
            combine.at(totals, self.parent[level], totals[level])
        return totals

    def above(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate values along the path from each node to its root."""
        totals = values.copy()
        for level in self.levels:
            totals[level] = combine(totals[level], totals[self.parent[level]])
        return totals

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to the root."""
        return self.above(np.where(mask, self.index, self.root), np.maximum)

    def among_children(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node's children that contain text."""
        is_nonempty_child = (self.depth > 0) & (self.chars > 0)
        return np.bincount(self.parent, values * is_nonempty_child, len(self.nodes))

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring node on each node's page, breaking ties by document order."""
        return np.lexsort((-scores, self.root))[self.root]


@lru_cache(maxsize=1 << 14)
def _cue_bits(tag: str, names: str) -> int:
    words = _TOKEN.findall(_STATE.sub("", names)) + [tag] * (tag != "body")
    return sum({_CUE_BITS.get(word.lower(), 0) for word in words})


def node_features(forest: Forest) -> dict[str, np.ndarray]:
    """Compute one value per node for each feature. Text nodes use their element's context."""
    tag_group = forest.of_nodes(lambda node: _TAG_TO_GROUP.get(node.tag, -1))
    is_tag = {name: tag_group == index for index, name in enumerate(_TAG_GROUPS)}
    element = np.where(is_tag["text"], forest.parent, forest.index)
    parent, root = forest.parent[element], forest.root
    chars = np.maximum(forest.chars, 1)
    own_link_chars = forest.of_nodes(lambda node: node.link_chars)
    own_plain_chars = forest.own_chars - own_link_chars
    plain_chars = forest.below(own_plain_chars)
    n_runs = forest.below(is_tag["text"])
    text_share = plain_chars / np.maximum(plain_chars[root], 1)
    has_title = forest.below(is_tag["title"]) > 0
    has_article = forest.below(is_tag["article"] | is_tag["main"]) > 0
    n_children = np.maximum(forest.among_children(np.ones(len(tag_group))), 1)
    is_sentence = forest.of_nodes(
        lambda node: node.text.endswith((".", "!", "?", "。"))
    )
    has_copyright = forest.of_nodes(lambda node: "©" in node.text)

    subtree = {
        "chars": forest.chars,
        "runs": n_runs,
        "share": text_share,
        "link_density": forest.below(own_link_chars) / chars,
        "text_density": forest.chars / np.maximum(forest.below(~is_tag["text"]), 1),
        "sentence_share": forest.below(is_sentence) / np.maximum(n_runs, 1),
        "copyright_share": forest.below(forest.own_chars * has_copyright) / chars,
        "short_runs": forest.below(is_tag["text"] & (forest.own_chars < 40))
        / np.maximum(n_runs, 1),
        "controls": forest.below(forest.of_nodes(lambda node: node.controls)),
        "has_title": has_title,
        "children": n_children,
        "paragraph_children": forest.among_children(
            is_tag["paragraph"] | is_tag["text"]
        )
        / n_children,
        "nested_children": forest.among_children(n_runs > 1) / n_children,
    }
    features = {"is_text": is_tag["text"], "depth": forest.depth} | subtree
    for name, ancestor in (("parent", parent), ("grandparent", forest.parent[parent])):
        features |= {
            f"{name}_{key}": values[ancestor] for key, values in subtree.items()
        }
    features |= {
        f"is_{name}": mask[element] for name, mask in is_tag.items() if name != "text"
    }
    sibling_link_density = forest.among_children(subtree["link_density"]) / n_children
    sibling_similarity = _similar_sibling_ratio(forest)
    features |= {
        "look_alike_share": sibling_similarity[element],
        "parent_look_alike_share": sibling_similarity[parent],
        "sibling_link_density": sibling_link_density[parent],
        "sibling_chars": (forest.chars / n_children)[parent],
        "share_of_parent": forest.chars[element] / chars[parent],
        "has_article": has_article,
        "articles_around": forest.above(is_tag["article"].astype(int), np.add),
        "in_main": forest.above(is_tag["main"], np.logical_or),
        "page_has_article": has_article[root],
        "is_named": forest.of_nodes(lambda node: bool(node.names))[element],
    }

    # A wrapper such as <form> or <div class="sidebar-left"> has a boilerplate cue but also contains
    # the article. Likewise, an article's header has a boilerplate cue but contains the headline.
    cues = forest.of_nodes(lambda node: _cue_bits(node.tag, node.names))
    has_only_content_cues = (cues > 0) & (cues >> len(CONTENT_CUES) == 0)
    is_wrapper = has_title & ((text_share > 0.5) & (n_runs > 2) | has_article)
    cues = np.where(is_wrapper & ~has_only_content_cues, 0, cues)
    has_boilerplate_cue = cues >> len(CONTENT_CUES) > 0
    inherited_cues = forest.above(cues, np.bitwise_or)
    for bit, name in enumerate(_CUES):
        features[f"in_{name}"] = inherited_cues >> bit & 1
    for name, has_cue in (
        ("boilerplate", has_boilerplate_cue),
        ("content", has_only_content_cues),
    ):
        cue_node = forest.nearest(has_cue)
        distance = forest.depth[element] - forest.depth[cue_node]
        features[f"{name}_distance"] = np.where(cue_node == root, _NONE, distance)
        features |= {
            f"{name}_share": text_share[cue_node],
            f"{name}_has_title": has_title[cue_node],
        }
        features[f"{name}_cues_of_page"] = forest.below(has_cue)[root]

    # The anchor is the element whose direct paragraphs have the most non-link, non-boilerplate text.
    is_clean = inherited_cues >> len(CONTENT_CUES) == 0
    clean_chars = forest.below(own_plain_chars * is_clean)
    container = np.where(n_runs[element] > 1, element, parent)
    anchor = forest.best_of_page(
        np.bincount(container, own_plain_chars * is_clean, len(tag_group))
    )
    title_score = 4 + 2 * (inherited_cues % (1 << len(CONTENT_CUES)) > 0) + is_clean
    title = forest.best_of_page(
        is_tag["title"] * (title_score - subtree["link_density"])
    )
    features |= {
        "is_clean": is_clean,
        "clean_share": clean_chars / np.maximum(clean_chars[root], 1),
    }
    runs_before = np.cumsum(is_tag["text"]) - is_tag["text"]
    chars_before = np.cumsum(own_plain_chars) - own_plain_chars
    features["text_before"] = (chars_before - chars_before[root]) / np.maximum(
        plain_chars[root], 1
    )
    contains_anchor, contains_title = (
        forest.below(forest.index == target) > 0 for target in (anchor, title)
    )
    # The story node is the lowest common ancestor of the headline and the anchor.
    story = forest.best_of_page(
        forest.depth * (contains_anchor & (contains_title | (title == root)))
    )
    for name, target in (("anchor", anchor), ("title", title), ("story", story)):
        common_ancestor = forest.nearest(forest.below(forest.index == target) > 0)
        features |= {
            f"steps_up_to_{name}": forest.depth[element]
            - forest.depth[common_ancestor],
            f"steps_down_to_{name}": forest.depth[target]
            - forest.depth[common_ancestor],
            f"runs_after_{name}": runs_before - runs_before[target],
            f"{name}_is_root": target == root,
            f"link_density_around_{name}": subtree["link_density"][common_ancestor],
        }

    # A node's branch is its largest enclosing subtree that contains neither anchor nor headline.
    on_path = contains_anchor | contains_title
    branch = forest.nearest(on_path | on_path[forest.parent])
    branch_keys = [
        *subtree,
        "look_alike_share",
        "is_named",
        "is_list",
        "is_quote",
        "is_table",
    ]
    features |= {f"branch_{key}": features[key][branch] for key in branch_keys}
    return features


def _similar_sibling_ratio(forest: Forest) -> np.ndarray:
    """Return the fraction of each node's sibling text in siblings with the same tag and names."""
    key_to_group: dict[tuple, int] = {}
    keys = (
        (parent, n.tag, n.names)
        for parent, n in zip(forest.parent.tolist(), forest.nodes)
    )
    group_ids = np.array(
        [key_to_group.setdefault(key, len(key_to_group)) for key in keys]
    )
    similar_chars = np.bincount(group_ids, forest.chars)[group_ids] - forest.chars
    return similar_chars / np.maximum(forest.chars[forest.parent] - forest.chars, 1)


def feature_matrix(forest: Forest, names: Sequence[str]) -> np.ndarray:
    """Build a matrix with one row per feature in ``names`` and one column per node with text."""
    features = node_features(forest)
    has_text = forest.chars > 0
    return np.stack([features[name][has_text] for name in names], dtype=np.float32)


FEATURE_NAMES = tuple(node_features(Forest([[Node("body", -1)]])))
