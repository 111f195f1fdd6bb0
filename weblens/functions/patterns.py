"""Regular expressions that split a Common Log Format line into fields.

Every field is taken from the first match of its own pattern, so a damaged
line still yields the fields that survive.  Patterns that use ``.`` or ``$``
start with Java's UNIX_LINES flag ``(?d)``: only ``\n`` then ends a line, so
``.`` matches any other character (such as U+0085) and ``$`` means the end of
the text, as in RE2 and most other engines.
"""

# Java's UNIX_LINES flag.
_UNIX_LINES = "(?d)"

# First token of the line, up to the first whitespace.
HOST = r"^(\S+)\s"

# Bracketed time text with its UTC offset: "dd/Mon/yyyy:HH:mm:ss -hhmm".
TIMESTAMP = r"\[([^\]\s]+ [+-]\d{4})\]"

# Quoted request, the shortest quoted text followed by a three-digit status.
REQUEST = _UNIX_LINES + r'"(.*?)"\s\d{3}(\s|$)'

# Split of the request text: method, endpoint (may hold blanks), protocol.
# Group 1 is the method, group 2 the endpoint and group 4 the protocol.
REQUEST_PARTS = _UNIX_LINES + r"^(\S+)\s+(\S.*?)(\s+(HTTP/\S+))?\s*$"

# Three-digit status right after the closing quote of the request.
STATUS = _UNIX_LINES + r'"\s(\d{3})(\s|$)'

# Response size right after the status; "-" does not match.
CONTENT_SIZE = _UNIX_LINES + r'"\s\d{3}\s(\d+)(\s|$)'

# The wall-clock part of the time text: dd/Mon/yyyy:HH:mm:ss, nothing else.
CLOCK = _UNIX_LINES + r"^(\d{2})/(.{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})$"

# The trailing UTC offset of the time text.
OFFSET = _UNIX_LINES + r"([+-])(\d{2})(\d{2})$"

# A host name in dotted form: some text, a dot, then at least two characters.
DOTTED_HOST = _UNIX_LINES + r"^\S+\.\S{2,}$"

# Combined Log Format trailer after status and size: "referrer" "agent".
# The agent runs to the last quote, since agents may contain quotes.
REFERRER_AGENT = _UNIX_LINES + r'"\s\d{3}\s(?:\d+|-)\s+"([^"]*)"\s+"(.*)"\s*$'

# Linear-time forms of the patterns above, used by the parser.  Java's
# backtracking engine would take time quadratic in the length of some junk
# lines (thousands of quotes, '[' or blanks); these forms give the same
# results on every line without a line break, in time linear in its length.

# The request, matched from the first quote of the line: when no closing
# quote and status follow the first quote, none follow a later one.
REQUEST_FROM_FIRST_QUOTE = _UNIX_LINES + r'^[^"]*+"(.*?)"\s\d{3}(\s|$)'

# The time text starts at the first '[' of a run of characters that are
# neither blank nor ']'; a later '[' of the same run ends at the same place.
TIMESTAMP_LINEAR = r"(?:^|[\]\s])[^\]\s\[]*+\[([^\]\s]++ [+-]\d{4})\]"

# The request split into its first token and the rest (from the first
# non-blank after the blanks that follow it).
REQUEST_METHOD = r"^(\S+)\s+\S"
REQUEST_REST = _UNIX_LINES + r"^\S+\s+(\S.*)$"
FIRST_TOKEN = r"^(\S+)"

# The characters \s stands for.
WHITESPACE = " \t\n\x0b\x0c\r"

# A user agent that declares itself a robot: "bot", "crawl", "spider" or
# "slurp" in any ASCII letter case.
BOT_AGENT = r"[Bb][Oo][Tt]|[Cc][Rr][Aa][Ww][Ll]|[Ss][Pp][Ii][Dd][Ee][Rr]|[Ss][Ll][Uu][Rr][Pp]"
