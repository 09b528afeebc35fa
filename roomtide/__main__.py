from roomtide.cli import main

main()
