"""DuckDB SQL equivalent of the image-to-tensor conversion."""

IMAGE_TENSORS = """
SELECT row_id,
       CASE WHEN is_valid THEN list_transform(
           range(28), lambda r: list_transform(pixels[28 * r + 1:28 * r + 28], lambda p: [(p / 255)::FLOAT]))
       END AS unit_tensor,
       CASE WHEN is_valid THEN list_transform(pixels, lambda p: (p::DOUBLE / 127.5 - 1)::FLOAT) END AS signed_pixels
FROM (SELECT *, len(pixels) = 784 AND len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) = 784 AS is_valid
      FROM images)"""
