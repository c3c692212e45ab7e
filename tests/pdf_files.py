"""Helpers for building minimal PDF files in tests."""

import zlib

WIN_ANSI_FONT = (
    b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>"
)


def build_content_stream(text: str) -> bytes:
    """Build a page content stream that renders each line of `text`."""
    escaped = (
        text.encode("cp1252")
        .replace(b"\\", b"\\\\")
        .replace(b"(", b"\\(")
        .replace(b")", b"\\)")
    )
    lines = b"".join(
        b"(%s) Tj T*\n" % line for line in escaped.replace(b"\r", b"\\r").split(b"\n")
    )
    return b"BT /F1 10 Tf 14 TL 60 750 Td\n" + lines + b"ET"


def pdf(
    *pages: str | bytes, compress: bool = True, font: bytes = WIN_ANSI_FONT
) -> bytes:
    """Build a PDF with one page per string or raw content stream. Page objects are stored in reverse order."""
    page_refs = b" ".join(
        b"%d 0 R" % (5 + 2 * index) for index in reversed(range(len(pages)))
    )
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%s] /Count %d /Resources << /Font << /F1 3 0 R >> >> >>"
        % (page_refs, len(pages)),
        font,
    ]
    for page in reversed(pages):
        data = build_content_stream(page) if isinstance(page, str) else page
        data, stream_filter = (
            (zlib.compress(data), b"/Filter /FlateDecode") if compress else (data, b"")
        )
        objects.append(
            b"<< %s /Length %d >>\nstream\n%s\nendstream"
            % (stream_filter, len(data), data)
        )
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % len(objects)
        )
    return assemble_pdf(objects)


def assemble_pdf(objects: list[bytes]) -> bytes:
    """Assemble a PDF from its objects, numbered from 1. The first object must be the catalog."""
    content = b"%PDF-1.4\n"
    xref_entries = b"0000000000 65535 f \n"
    for object_number, body in enumerate(objects, 1):
        xref_entries += b"%010d 00000 n \n" % len(content)
        content += b"%d 0 obj\n%s\nendobj\n" % (object_number, body)
    size = len(objects) + 1
    trailer = b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (
        size,
        len(content),
    )
    return content + b"xref\n0 %d\n" % size + xref_entries + trailer
