"""Sandboxed chat template expressions: a small subset of Python that can only access the values in scope.

Nothing is ever passed to ``eval``. ``a.b`` looks up the key ``b`` in the mapping ``a`` and never reads a real
attribute, only :data:`FUNCTIONS` can be called, and string repetition and formatting are not allowed.
"""

import ast
import operator
from collections.abc import Callable, Mapping
from typing import Any

from gapcast.errors import SettingsError

Scope = Mapping[str, Any]
Evaluator = Callable[[Scope], Any]

FUNCTIONS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "title": str.title,
    "length": len,
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}


class TemplateError(SettingsError):
    """Raised when a template is malformed or uses a feature that the sandbox does not allow."""


def parse_expression(source: str) -> ast.expr:
    try:
        tree = ast.parse(f"({source})", mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"Cannot read the expression {source!r}") from error
    # Compile now to reject disallowed syntax, even in branches that constant folding will remove.
    compile_expression(tree)
    return tree


def find_variable_names(tree: ast.expr) -> set[str]:
    callees = {node.func for node in ast.walk(tree) if isinstance(node, ast.Call)}
    return {
        node.id
        for node in ast.walk(tree)
        if isinstance(node, ast.Name) and node not in callees
    }


def fold_constants(tree: ast.expr, constants: Scope) -> ast.expr:
    """Replace each subexpression that depends only on ``constants`` with its value."""

    class ConstantFolder(ast.NodeTransformer):
        def visit(self, node: ast.AST) -> ast.AST:
            if (
                isinstance(node, ast.expr)
                and find_variable_names(node) <= constants.keys()
            ):
                return ast.Constant(compile_expression(node)(constants))
            if isinstance(node, ast.Call):
                return ast.Call(
                    node.func, [self.visit(argument) for argument in node.args], []
                )
            if isinstance(node, ast.IfExp) and isinstance(
                test := self.visit(node.test), ast.Constant
            ):
                return self.visit(node.body if test.value else node.orelse)
            return self.generic_visit(node)

    return ConstantFolder().visit(tree)


def compile_expression(tree: ast.expr) -> Evaluator:
    match tree:
        case ast.Constant(value):
            return lambda scope: value
        case ast.Name(name):
            return operator.itemgetter(name)
        case ast.Attribute(container, name):
            return _compile_call(operator.getitem, container, ast.Constant(name))
        case ast.Subscript(container, index):
            return _compile_call(operator.getitem, container, index)
        case ast.Slice(lower, upper, None):
            return _compile_call(
                slice, lower or ast.Constant(None), upper or ast.Constant(None)
            )
        case ast.List(items) | ast.Tuple(items):
            return _compile_call(lambda *values: values, *items)
        case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
            return _compile_call(FUNCTIONS[name], argument)
        case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
            return _compile_call(_OPERATORS[type(op)], operand)
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return _compile_call(_OPERATORS[type(op)], left, right)
        case ast.BoolOp(op, [head, *tail]):
            first, rest = map(
                compile_expression,
                (head, ast.BoolOp(op, tail) if tail[1:] else tail[0]),
            )
            if isinstance(op, ast.And):
                return lambda scope: first(scope) and rest(scope)
            return lambda scope: first(scope) or rest(scope)
        case ast.IfExp(test, body, orelse):
            condition, if_true, if_false = map(compile_expression, (test, body, orelse))
            return lambda scope: if_true(scope) if condition(scope) else if_false(scope)
    raise TemplateError(f"Templates may not use {ast.unparse(tree)!r}")


def _compile_call(function: Callable, *operands: ast.expr) -> Evaluator:
    arguments = [compile_expression(operand) for operand in operands]
    return lambda scope: function(*[argument(scope) for argument in arguments])
