"""Evaluate SPDX licence expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from typing import NamedTuple

# Licence family -> (identifier prefix regex, restriction score from 0 to 1).
LICENSE_FAMILIES = {
    "public-domain": (r"cc0|unlicense|pddl", 0.0),
    "mit": (r"mit\b", 0.2),
    "bsd": (r"0?bsd", 0.2),
    "isc": (r"isc\b", 0.2),
    "zlib": (r"zlib", 0.2),
    "apache": (r"apache", 0.2),
    "cc-by-nc": (r"cc-by-nc", 0.9),
    "cc-by-nd": (r"cc-by-nd", 0.9),
    "cc-by-sa": (r"cc-by-sa", 0.6),
    "cc-by": (r"cc-by", 0.3),
    "mpl": (r"mpl", 0.5),
    "epl": (r"epl", 0.5),
    "lgpl": (r"lgpl", 0.5),
    "gfdl": (r"gfdl", 0.6),
    "gpl": (r"gpl", 0.7),
    "agpl": (r"agpl", 0.8),
    "proprietary": (r"proprietary", 1.0),
    "unknown": (r"", 1.0),
}

# An exception exempts linked code from copyleft, so the licence is scored like weak copyleft.
_RESTRICTION_WITH_EXCEPTION = {"gpl": 0.5, "agpl": 0.6}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


class LicenseExpression(NamedTuple):
    """A fully parenthesised expression, its licence families and the score of its most permissive option."""

    expression: str
    families: frozenset[str]
    restriction: float


def get_restriction_score(family: str) -> float:
    return LICENSE_FAMILIES[family][1]


def evaluate(text: str, start: int = 0) -> LicenseExpression | None:
    """Evaluate the expression at offset ``start`` of lower-case ``text``, returning None if it is malformed.

    Parsing stops at the first token that cannot continue the expression. WITH binds tighter than AND,
    and AND tighter than OR. AND takes the higher restriction score of its operands and OR the lower.
    """
    stack: list[LicenseExpression] = []
    for token in _to_postfix(text, start):
        if token not in _PRECEDENCE:
            family = next(
                name
                for name, (pattern, _) in LICENSE_FAMILIES.items()
                if re.match(pattern, token)
            )
            stack.append(
                LicenseExpression(
                    token, frozenset([family]), get_restriction_score(family)
                )
            )
            continue
        right, left = stack.pop(), stack.pop()
        expression = f"({left.expression} {token.upper()} {right.expression})"
        if token != "with":
            combine = max if token == "and" else min
            stack.append(
                LicenseExpression(
                    expression,
                    left.families | right.families,
                    combine(left.restriction, right.restriction),
                )
            )
        elif "(" in left.expression + right.expression:
            return None
        else:
            [family] = left.families
            stack.append(
                LicenseExpression(
                    expression,
                    left.families,
                    _RESTRICTION_WITH_EXCEPTION.get(family, left.restriction),
                )
            )
    return stack[0] if stack else None


def _to_postfix(text: str, position: int) -> list[str]:
    """Convert an expression to postfix tokens with Dijkstra's shunting-yard algorithm.

    Return an empty list if there is a dangling operator or an unclosed parenthesis.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    while match := _TOKEN_PATTERN.match(text, position):
        token, position = match[1], match.end()
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
            depth -= 1
        else:
            break
    return [] if expects_operand or depth else output + operator_stack[::-1]
