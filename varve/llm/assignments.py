"""Extract name-value pairs from source code and configuration.

Documents mix prose with fragments of many languages, so no single grammar can parse them. Instead, the lexer finds
each assignment operator, reads the targets to its left and parses the expression to its right. This covers
C-like languages, Python, shell, PHP, Ruby, Dockerfiles, JSON, YAML, TOML, INI, XML, URLs and query strings.
Scanning resumes after each expression and only rescans the contents of its string literals, so it takes linear time.
"""

import re
from collections.abc import Iterator

import regex

from varve.llm.constants import Assignment, Form, Operand


def _compile_pattern(pattern: str) -> regex.Pattern:
    return regex.compile(pattern, regex.VERBOSE | regex.MULTILINE)


ASSIGNMENT_HEAD_RE = _compile_pattern(
    r"""[=!<>]==? | :: | :// | (?P<assigns> := | => | [+.?]?= | : )
      | ^[ \t]*+ (?: \#[ \t]*+define | ENV | setenv ) [ \t]++ (?P<defines>\w++) (?=[ \t]++[^=])"""
)
TARGET_RE = _compile_pattern(
    r"""(?r) (?P<name>[\w.-]++) (?: \\?+["'] | [ ]string )?+ (?: \[\d*+\] | [\])] )?+ [ \t]*+"""
)
KEY_RE = _compile_pattern(r"""(?r) (?: ["'] | ^[ \t-]*+ [\w.-]++ ) [ \t]*+""")
LINE_END_RE = _compile_pattern(r"[ \t\r]*+ $")
PRECEDING_TARGETS_RE = _compile_pattern(
    r"(?r) (?: (?P<name>[\w.]++) [ \t]*+ , [ \t]*+ \$?+ )*+"
)
TYPE_ANNOTATION_RE = _compile_pattern(
    r"[ \t]++ [\w.&?]++ (?: [\[<] [^:=\n]* [\]>] )? (?: [ ]?\|[ ]? [\w.]++ )*+ [ \t]++ =(?!=)"
)
BLOCK_SCALAR_HEADER_RE = _compile_pattern(r"[ \t]++ [|>][-+\d]{0,2} [ \t]*+ \r?$")
BLOCK_SCALAR_LINE_RE = _compile_pattern(
    r"(?: [ \t\r]*+\n )++ (?P<indent>[ \t]*+) (?P<content> [^\r\n]*\S )"
)
INI_SECTION_RE = _compile_pattern(r'^\[ [\w .:"-]++ \] \r?$')

OPERAND_RE = _compile_pattern(r"""(?P<gap> (?: \s | \\\r?\n )*+ ) (?:
        (?P<prefix>[bfru@$]{0,2}+) (?>
            (?P<quote> "{3} | '{3} ) (?P<quoted>(?s:.*?)) (?P=quote)
          | (?<!\\) (?P<quote>["'`]) (?P<quoted> (?: \\. | (?!(?P=quote))[^\\\n] )*+ ) (?P=quote)
          | \\" (?P<quoted>.*?) \\"
        ) (?!\w)
      | (?P<opens>[(\[])
      | (?:new[ ])? (?P<call>[\w.$]++) (?=[(\[])
      | (?P<bare> \$\{[^{}\n]*+\} | [\w.$]++(?=\+["']) | [^\s,;&"'`<>(){}\[\]=:]++ (?: ={1,2}+ (?![^\s,;&]) )?+ )
    )""")
CLOSING_BRACKETS_RE = _compile_pattern(r"(?: \s*+ (?P<closer>[)\]]) )*+")
OPERAND_SEPARATOR_RE = _compile_pattern(
    r"""(?P<comma> [ \t]*+, ) | (?P<joins> \s*+ (?: \+ | \|\| | \?[?:] | (?: \.\.? | or ) (?=\s*+["'$]) ) )
      | (?: [ \t] | \\\r?\n )*+ (?=["']) | (?P<breaks> \s++ (?=["']) )"""
)
LIST_ITEM_RE = _compile_pattern(r"[ \t]*+ \r?\n [ \t]*+ -(?=[ ])")
ASSIGNMENT_OPERATOR_RE = _compile_pattern(r"[ \t]*+ [:=]")
ARGUMENT_END_RE = _compile_pattern(r"[ \t]*+ [,)}+]")

# Wrappers evaluate to their arguments; lookups evaluate to the default that follows the key.
WRAPPER_FUNCTIONS = {
    "str",
    "bytes",
    "String",
    "SecretStr",
    "Secret",
    "b64decode",
    "atob",
    "from",
}
LOOKUP_FUNCTIONS = {
    "getenv",
    "env",
    "get",
    "fetch",
    "getProperty",
    "getOrDefault",
    "setdefault",
    "config",
}
LOOKUP_KEY_RE = _compile_pattern(
    r"""\( \s*+ ["':]?+[\w.-]++["']?+ \s*+ , (?: \s*+ (?:default|fallback) \s*+ = )?+"""
)
ARGUMENTS_RE = _compile_pattern(r"(?: \( [^()\n]*+ \) | \[ [^\[\]\n]*+ \] )++")
VARIABLE_RE = re.compile(r"@?[^\W\d]\w*+(?:[.+]\w++)*+")

# Assignments without an operator, keyed by a substring that every match contains: XML elements, calls such as
# define("NAME", "value"), and credentials in URLs.
EXTRA_ASSIGNMENT_PATTERNS = {
    "</": _compile_pattern(r"< (?P<name>[\w.:-]++) > (?P<value>[^<>\n]++) </"),
    "(": _compile_pattern(
        r"""\([ ]? (["']) (?P<name>[\w.-]++) \1 ,[ ]? (["']) (?P<value>[^"'\n]++) \3 [ ]?\)"""
    ),
    "://": _compile_pattern(r""":// [^\s:/@]*+ : (?P<value>[^\s/"'<>]+) @"""),
}


def lex_assignments(text: str) -> list[Assignment]:
    """Return all assignments of literals, variables or expressions combining them, in source order."""
    section = INI_SECTION_RE.search(text) if "[" in text else None
    assignments = list(
        _Lexer(text, section.end() if section else len(text)).assignments(0, len(text))
    )
    for marker, pattern in EXTRA_ASSIGNMENT_PATTERNS.items():
        for match in pattern.finditer(text) if marker in text else ():
            value = Operand(match["value"], match.start("value"), Form.QUOTED)
            assignments.append(
                Assignment(match.groupdict().get("name", "password"), "=", [value])
            )
    return sorted(assignments, key=lambda assignment: assignment.operands[0].start)


class _Lexer:
    """Lexer for one text. Past ``settings_from``, the first INI section header, ``name = word`` is config, not code."""

    def __init__(self, text: str, settings_from: int):
        self.text = text
        self.settings_from = settings_from

    def assignments(self, position: int, end: int) -> Iterator[Assignment]:
        """Yield the assignments that lie entirely between ``position`` and ``end``."""
        text, lower_bound = self.text, position
        while head := ASSIGNMENT_HEAD_RE.search(text, position, end):
            operator = head["assigns"]
            target = operator and TARGET_RE.match(text, lower_bound, head.start())
            names = [target["name"].lstrip("-")] if target else head.captures("defines")
            if target and operator in ("=", ":=") and position < target.start():
                names[:0] = reversed(
                    PRECEDING_TARGETS_RE.match(text, position, target.start()).captures(
                        "name"
                    )
                )
            lower_bound = position = head.end()
            if not names or (operator == ":" and self._opens_suite(head, end)):
                continue
            if operator == ":" and (
                block_header := BLOCK_SCALAR_HEADER_RE.match(text, position, end)
            ):
                yield Assignment(
                    names[0],
                    operator,
                    [self._block(target.start(), block_header.end(), end)],
                )
                continue
            if operator == ":" and (
                annotation := TYPE_ANNOTATION_RE.match(text, position, end)
            ):
                operator = "="
                lower_bound = annotation.end()
                position = annotation.end()

            is_spaced = bool(operator) and text[position - len(operator) - 1] in " \t"
            is_code = is_spaced and operator != ":" and position < self.settings_from
            expression = _ExpressionParser(
                text, position, end, len(names), operator == ":", is_code
            )
            values = expression.values
            if len(values) > 1 and not (
                is_spaced or any(operand.form is Form.QUOTED for operand in values[-1])
            ):
                values = values[:1]
            for name, operands in zip(names[-len(values) :], values):
                if operands:
                    yield Assignment(name, operator or "=", operands)
            for string in expression.strings:
                yield from self.assignments(string.start, string.end)
            position = expression.position

    def _opens_suite(self, colon: regex.Match, end: int) -> bool:
        """Return whether a colon opens a code block. Only a mapping key can have its value on the following lines."""
        is_key = KEY_RE.match(self.text, 0, colon.start())
        return not is_key and bool(
            self.text[colon.start() - 1] == ")"
            or LINE_END_RE.match(self.text, colon.end(), end)
        )

    def _block(self, key_start: int, position: int, end: int) -> Operand:
        """Parse a YAML block scalar: the following lines that are indented deeper than the key at ``key_start``."""
        key_column = key_start - self.text.rfind("\n", 0, key_start) - 1
        start = None
        while (line := BLOCK_SCALAR_LINE_RE.match(self.text, position, end)) and len(
            line["indent"]
        ) > key_column:
            start = start or line.start("content")
            position = line.end()
        return Operand(
            self.text[start or position : position], start or position, Form.QUOTED
        )


class _ExpressionParser:
    """Parser for the right-hand side of an assignment. After construction, ``position`` is where parsing stopped.

    ``values`` holds the operands of each target, whether they are concatenated, list items or fallbacks.
    Brackets are tracked with a depth counter instead of recursion, so nesting depth is unlimited.
    """

    def __init__(
        self,
        text: str,
        position: int,
        end: int,
        num_targets: int,
        is_mapping: bool,
        is_code: bool,
    ):
        self.text = text
        self.position = position
        self.end = end
        self.targets = num_targets
        self.is_mapping = is_mapping
        self.is_code = is_code
        self.values: list[list[Operand]] = [[]]
        self.strings: list[Operand] = []
        self.depth = 0
        self.is_first = True
        self.is_joined = False
        self.is_list = is_mapping and bool(self._take(LIST_ITEM_RE))
        while self._operand():
            self.is_first = False
            if not self._goes_on():
                return
        if len(self.values) > 1 and not self.values[-1]:
            self.values.pop()

    def _peek(self, pattern: regex.Pattern, position: int) -> regex.Match | None:
        return pattern.match(self.text, position, self.end)

    def _take(self, pattern: regex.Pattern) -> regex.Match | None:
        if match := self._peek(pattern, self.position):
            self.position = match.end()
        return match

    def _operand(self) -> bool:
        """Consume opening brackets and one operand. A call to an unknown function is an operand with no value."""
        while match := self._peek(OPERAND_RE, self.position):
            on_new_line = "\n" in match["gap"]
            if (
                on_new_line or self.depth or self.is_list or not self.is_first
            ) and self._peek(ASSIGNMENT_OPERATOR_RE, match.end()):
                return False
            if (
                on_new_line
                and self.is_first
                and not self.depth
                and match["quoted"] is None
            ):
                if match["gap"].endswith("\n") or not (self.is_mapping or self.is_code):
                    return False
            self.position, function_name = (
                match.end(),
                (match["call"] or "").rpartition(".")[2],
            )
            if match["opens"] or (
                function_name in LOOKUP_FUNCTIONS and self._take(LOOKUP_KEY_RE)
            ):
                self.depth += 1
            elif not match["call"]:
                self.values[-1].append(self._literal_or_name(match))
                return True
            elif function_name not in WRAPPER_FUNCTIONS:
                return bool(self._take(ARGUMENTS_RE))
        return False

    def _literal_or_name(self, match: regex.Match) -> Operand:
        if match["quoted"] is not None:
            form = Form.TEMPLATE if {*match["prefix"]} & {"f", "$"} else Form.QUOTED
            self.strings.append(Operand(match["quoted"], match.start("quoted"), form))
            return self.strings[-1]
        word = match["bare"]
        in_code = self.is_code or self.depth or self._peek(ARGUMENT_END_RE, match.end())
        is_name = not word.startswith("$") and (
            self.is_joined or _is_variable(word, bool(in_code))
        )
        return Operand(word, match.start("bare"), Form.NAME if is_name else Form.BARE)

    def _goes_on(self) -> bool:
        """Consume closing brackets and any operand separator, and return whether the expression continues."""
        self.depth -= len(self._take(CLOSING_BRACKETS_RE).captures("closer"))
        if self.is_list and self._take(LIST_ITEM_RE):
            return True
        separator = self._peek(OPERAND_SEPARATOR_RE, self.position)
        if self.depth < 0 or not separator:
            return False
        if separator["comma"] and self.depth <= 1 and len(self.values) < self.targets:
            self.values.append([])
        elif (separator["comma"] or separator["breaks"]) and not self.depth:
            return False
        self.position, self.is_joined = separator.end(), bool(separator["joins"])
        return True


def _is_variable(word: str, in_code: bool) -> bool:
    """Guess whether an unquoted word is a variable or a literal. Variables tend to have separators and few digits."""
    digit_runs = re.findall(r"\d+", word)
    if not VARIABLE_RE.fullmatch(word) or len(digit_runs) > 2:
        return False
    has_few_digits = len("".join(digit_runs)) < 2
    return (
        (has_few_digits or not word.isalnum())
        if in_code
        else has_few_digits and "." in word
    )
