"""Chat template compiler: parses source into a syntax tree, folds constants and builds Python closures.

A template is text with ``{{ expression }}``, ``{# comments #}`` and these tags::

    {% for name in items %} ... {% endfor %}     with loop.index0, .index, .first, .last and .length
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% set name = value %}                       scoped to the rest of the enclosing block
    {% generation %} ... {% endgeneration %}     marks what the model is trained to produce

A ``-`` just inside a delimiter strips the whitespace on that side. A template must read ``messages`` in
exactly one loop, not nested in another, so that a long conversation can be rendered in chunks.
"""

import ast
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from gapcast.llm.expressions import (
    Scope,
    TemplateError,
    compile_expression,
    fold_constants,
    find_variable_names,
    parse_expression,
)

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_LITERALS = {"true": True, "false": False, "none": None}


class OutputNode(NamedTuple):
    value: ast.expr


class IfNode(NamedTuple):
    test: ast.expr
    body: list
    orelse: list


class ForNode(NamedTuple):
    name: str
    items: ast.expr
    body: list


class Set(NamedTuple):
    name: str
    value: ast.expr
    body: list


class GenerationNode(NamedTuple):
    body: list


Node = OutputNode | IfNode | ForNode | Set | GenerationNode


@dataclass(frozen=True)
class SequenceSlice:
    """Consecutive ``items`` beginning at index ``start`` of a sequence whose total size is ``length``."""

    items: Sequence
    start: int
    length: int


@dataclass
class RenderedText:
    """Rendered text and the code point spans produced inside generation blocks."""

    pieces: list[str] = field(default_factory=list)
    generated: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0
    generating: bool = False
    finished: bool = False

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def write(self, piece: str) -> None:
        if piece and not self.finished:
            if self.generating:
                extends_span = self.generated and self.generated[-1][1] == self.length
                self.generated.append(
                    (
                        self.generated.pop()[0] if extends_span else self.length,
                        self.length + len(piece),
                    )
                )
            self.pieces.append(piece)
            self.length += len(piece)

    def restart(self) -> None:
        self.pieces, self.generated, self.length = [], [], 0


Renderer = Callable[[Scope, RenderedText], None]


def compile_template(
    source: str, constants: Scope
) -> Callable[[SequenceSlice], RenderedText]:
    """Return a function that renders a message slice. Outputs of consecutive slices concatenate to the full text."""
    tree = fold(parse(source), {**_LITERALS, **constants})
    if _validate_and_count_message_loops(tree, bound=()) != 1:
        raise TemplateError("A template needs exactly one loop over messages")
    render = _compile_block(tree)

    def render_messages(messages: SequenceSlice) -> RenderedText:
        render({"messages": messages}, out := RenderedText())
        return out

    return render_messages


def parse(source: str) -> list[Node]:
    return _parse_block(_tokenize(source), ends=())[0]


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``(keyword, content)`` pairs. The keyword is ``""`` for plain text and ``"{{"`` for expressions."""
    parts = _TAG.split(source)
    tags = ["", *parts[1::2], ""]
    for prev_tag, text, tag in zip(tags, parts[::2], tags[1:]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield "", text.rstrip() if tag[2:3] == "-" else text
        tag_body = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "{{", tag_body
        elif tag.startswith("{%"):
            keyword, *content = tag_body.split(maxsplit=1) or [tag]
            yield keyword, "".join(content)


def _parse_block(
    tokens: Iterator[tuple[str, str]], ends: Collection[str]
) -> tuple[list[Node], str, str]:
    """Parse up to one of the tags in ``ends``, and return the nodes with that tag's keyword and content."""
    nodes: list[Node] = []
    for keyword, content in tokens:
        if keyword in ends:
            return nodes, keyword, content
        if keyword in ("", "{{"):
            nodes.append(
                OutputNode(
                    parse_expression(content) if keyword else ast.Constant(content)
                )
            )
        elif keyword == "if":
            nodes.append(_parse_if(content, tokens))
        elif keyword == "generation":
            nodes.append(GenerationNode(_parse_block(tokens, ["endgeneration"])[0]))
        elif keyword == "for" and (
            header := re.fullmatch(r"(\w+)\s+in\s+(.+)", content, re.DOTALL)
        ):
            nodes.append(
                ForNode(
                    header[1],
                    parse_expression(header[2]),
                    _parse_block(tokens, ["endfor"])[0],
                )
            )
        elif keyword == "set" and (
            header := re.fullmatch(r"(\w+)\s*=(.+)", content, re.DOTALL)
        ):
            body, keyword, content = _parse_block(tokens, ends)
            return (
                [*nodes, Set(header[1], parse_expression(header[2]), body)],
                keyword,
                content,
            )
        else:
            raise TemplateError(f"Unexpected tag: {keyword} {content}")
    if ends:
        raise TemplateError(f"The template ends where one of {list(ends)} is missing")
    return nodes, "", ""


def _parse_if(test: str, tokens: Iterator[tuple[str, str]]) -> IfNode:
    body, keyword, content = _parse_block(tokens, ["elif", "else", "endif"])
    if keyword == "elif":
        return IfNode(parse_expression(test), body, [_parse_if(content, tokens)])
    return IfNode(
        parse_expression(test),
        body,
        _parse_block(tokens, ["endif"])[0] if keyword == "else" else [],
    )


def fold(nodes: Sequence[Node], constants: Scope) -> list[Node]:
    """Fold constant expressions, eliminate dead branches and merge adjacent text."""
    folded: list[Node] = []
    for node in (
        folded_node
        for source_node in nodes
        for folded_node in _fold_node(source_node, constants)
    ):
        match folded[-1:], node:
            case _, OutputNode(ast.Constant("")):
                pass
            case [OutputNode(ast.Constant(prev_text))], OutputNode(ast.Constant(text)):
                folded[-1] = OutputNode(ast.Constant(f"{prev_text}{text}"))
            case _:
                folded.append(node)
    return folded


def _fold_node(node: Node, constants: Scope) -> list[Node]:
    def drop_shadowed(*names: str) -> Scope:
        return {name: value for name, value in constants.items() if name not in names}

    match node._make(
        fold_constants(child, constants) if isinstance(child, ast.expr) else child
        for child in node
    ):
        case IfNode(ast.Constant(condition), body, orelse):
            return fold(body if condition else orelse, constants)
        case IfNode(test, body, orelse):
            return [IfNode(test, fold(body, constants), fold(orelse, constants))]
        case Set(name, ast.Constant(value), body):
            return fold(body, {**constants, name: value})
        case Set(name, value, body):
            return [Set(name, value, fold(body, drop_shadowed(name)))]
        case ForNode(name, items, body):
            return [ForNode(name, items, fold(body, drop_shadowed(name, "loop")))]
        case GenerationNode(body):
            return [GenerationNode(fold(body, constants))]
        case output_node:
            return [output_node]


def _validate_and_count_message_loops(
    nodes: Sequence[Node], bound: tuple[str, ...]
) -> int:
    """Count the loops over ``messages``, raising ``TemplateError`` on any other use of it or any unbound name."""
    loop_count = 0
    for node in nodes:
        expressions = [child for child in node if isinstance(child, ast.expr)]
        if (
            isinstance(node, ForNode)
            and ast.unparse(node.items) == "messages"
            and "loop" not in bound
        ):
            loop_count, expressions = loop_count + 1, []
        if unbound := {
            name
            for expression in expressions
            for name in find_variable_names(expression)
        }.difference(bound):
            raise TemplateError(f"Not available here: {sorted(unbound)}")
        bindings = (
            (node.name, "loop")
            if isinstance(node, ForNode)
            else (node.name,) if isinstance(node, Set) else ()
        )
        loop_count += sum(
            _validate_and_count_message_loops(child, bound + bindings)
            for child in node
            if isinstance(child, list)
        )
    return loop_count


def _compile_block(nodes: Sequence[Node]) -> Renderer:
    renderers = [_compile_node(node) for node in nodes]

    def render_block(scope: Scope, out: RenderedText) -> None:
        for render in renderers:
            render(scope, out)

    return renderers[0] if len(renderers) == 1 else render_block


def _compile_node(node: Node) -> Renderer:
    match node:
        case OutputNode(ast.Constant(value)):
            text = str(value)
            return lambda scope, out: out.write(text)
        case OutputNode(value):
            evaluate = compile_expression(value)
            return lambda scope, out: out.write(str(evaluate(scope)))
        case IfNode(test, body, orelse):
            condition, render_body, render_else = (
                compile_expression(test),
                _compile_block(body),
                _compile_block(orelse),
            )
            return lambda scope, out: (
                render_body(scope, out) if condition(scope) else render_else(scope, out)
            )
        case Set(name, value, body):
            evaluate, render_body = compile_expression(value), _compile_block(body)
            return lambda scope, out: render_body({**scope, name: evaluate(scope)}, out)
        case ForNode(name, items, body):
            return _compile_loop(name, compile_expression(items), _compile_block(body))
        case GenerationNode(body):
            return _compile_generation(_compile_block(body))


def _compile_loop(
    name: str,
    evaluate: Callable[[Scope], Sequence | SequenceSlice],
    render_body: Renderer,
) -> Renderer:
    def render_loop(scope: Scope, out: RenderedText) -> None:
        items = evaluate(scope)
        chunk = (
            items
            if isinstance(items, SequenceSlice)
            else SequenceSlice(items, 0, len(items))
        )
        if chunk.start:
            out.restart()
        for index, item in enumerate(chunk.items, chunk.start):
            loop_vars = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index + 1 == chunk.length,
            }
            render_body(
                {**scope, name: item, "loop": {**loop_vars, "length": chunk.length}},
                out,
            )
        out.finished |= chunk.start + len(chunk.items) < chunk.length

    return render_loop


def _compile_generation(render_body: Renderer) -> Renderer:
    def render_generation(scope: Scope, out: RenderedText) -> None:
        was_generating, out.generating = out.generating, True
        render_body(scope, out)
        out.generating = was_generating

    return render_generation
